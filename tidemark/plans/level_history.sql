-- One level per sensor and second: of the stream's first arrival, else of the line that landed first.
WITH f AS (SELECT *, string_split(regexp_replace(line, ',+$', ''), ',') AS fields FROM reading_lines),
lines AS (
  SELECT landed_at, file_name, line_no, fields[1] AS id,
         CASE WHEN regexp_matches(translate(fields[2], '{unicode_digits}', '{unicode_digit_values}'), '^[+-]?[0-9]+$') THEN TRY_CAST(translate(fields[2], '{unicode_digits}', '{unicode_digit_values}') AS BIGINT) END AS ts,
         CASE WHEN regexp_matches(translate(fields[3], '{unicode_digits}', '{unicode_digit_values}'), '^[+-]?[0-9]+$') THEN TRY_CAST(translate(fields[3], '{unicode_digits}', '{unicode_digit_values}') AS INTEGER) END AS vc
  FROM f WHERE len(fields) >= 3),
entries AS (
  SELECT id, ts, vc, 'stream' AS origin, seq, NULL AS landed_at, NULL AS file_name, NULL AS line_no FROM readings
  UNION ALL SELECT id, ts, vc, 'file', NULL, landed_at, file_name, line_no FROM lines)
SELECT DISTINCT ON (id, ts) id, ts, vc, origin FROM entries
WHERE id IS NOT NULL AND vc IS NOT NULL AND ts BETWEEN 1000000000 AND 9999999999
ORDER BY id, ts, origin DESC, seq, landed_at, file_name, line_no
