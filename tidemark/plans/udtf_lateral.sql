-- One row per token with its length in UTF-16 code units.
WITH t AS (
  SELECT line_id, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS word
  FROM (SELECT line_id, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS toks FROM note_lines))
SELECT line_id, pos, word,
       CAST(length(word) + length(regexp_replace(word, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS INTEGER) AS length
FROM t
