-- Threshold rules ignored because their value is not a plain 32-bit integer.
WITH p AS (
  SELECT *, translate(value, '{unicode_digits}', '{unicode_digit_values}') AS t FROM thresholds)
SELECT rule_seq, effective_ts, value,
       CASE WHEN value IS NULL THEN 'missing value'
            WHEN regexp_matches(t, '^[+-]?[0-9]+$') THEN 'out of 32-bit range'
            ELSE 'not an integer' END AS reason
FROM p
WHERE NOT COALESCE(regexp_matches(t, '^[+-]?[0-9]+$') AND TRY_CAST(t AS INTEGER) IS NOT NULL, false)
