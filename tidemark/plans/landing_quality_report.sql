-- Per landed file: distinct lines, landings, valid and rejected lines.
WITH c AS (SELECT file_name, line_no, ANY_VALUE(line) AS line, COUNT(*) AS copies, MIN(landed_at) AS landed
           FROM reading_lines GROUP BY file_name, line_no),
l AS (SELECT * FROM c),
f AS (
  SELECT *, string_split(regexp_replace(line, ',+$', ''), ',') AS fields FROM l),
p AS (
  SELECT *,
    len(fields) >= 3
    AND regexp_matches(translate(fields[2], '{unicode_digits}', '{unicode_digit_values}'), '^[+-]?[0-9]+$')
    AND TRY_CAST(translate(fields[2], '{unicode_digits}', '{unicode_digit_values}') AS BIGINT) IS NOT NULL
    AND regexp_matches(translate(fields[3], '{unicode_digits}', '{unicode_digit_values}'), '^[+-]?[0-9]+$')
    AND TRY_CAST(translate(fields[3], '{unicode_digits}', '{unicode_digit_values}') AS INTEGER) IS NOT NULL AS ok
  FROM f)
SELECT file_name, MIN(landed) AS landed_at, COUNT(*) AS lines,
       CAST(SUM(copies) // COUNT(*) AS BIGINT) AS copies,
       COUNT(*) FILTER (WHERE ok) AS valid, COUNT(*) FILTER (WHERE NOT ok) AS rejected
FROM p GROUP BY file_name
