-- At each token occurrence, the count of its word so far in (line_id, pos) order.
WITH t AS (
  SELECT line_id, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS word
  FROM (SELECT line_id, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS toks FROM note_lines))
SELECT line_id, pos, word,
       COUNT(*) OVER (PARTITION BY word ORDER BY line_id, pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt
FROM t
