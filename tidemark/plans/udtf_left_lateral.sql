-- Tokens as (a, b = UTF-16 length); lines with no token kept with nulls.
WITH s AS (SELECT line_id, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS toks FROM note_lines),
t AS (
  SELECT line_id, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS a
  FROM s)
SELECT line_id, pos, a,
       CAST(length(a) + length(regexp_replace(a, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS INTEGER) AS b
FROM t
UNION ALL
SELECT line_id, NULL, NULL, NULL FROM s WHERE len(toks) = 0
