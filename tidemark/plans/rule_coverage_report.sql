-- Per threshold in force (each winning rule, or 0 before the first): validity range, readings, alerts.
WITH rules AS (
  SELECT rule_seq, effective_ts,
         TRY_CAST(CASE WHEN regexp_matches(translate(value, '{unicode_digits}', '{unicode_digit_values}'), '^[+-]?[0-9]+$')
                  THEN translate(value, '{unicode_digits}', '{unicode_digit_values}') END AS INTEGER) AS threshold
  FROM thresholds),
winners AS (
  SELECT effective_ts, arg_max(threshold, rule_seq) AS threshold
  FROM rules WHERE threshold IS NOT NULL GROUP BY effective_ts),
ranges AS (
  SELECT effective_ts AS rule_from, LEAD(effective_ts) OVER (ORDER BY effective_ts) AS rule_until, threshold
  FROM winners),
r AS (
  SELECT r.vc,
         (SELECT max(w.effective_ts) FROM winners w WHERE w.effective_ts <= r.ts) AS rule_from
  FROM readings r WHERE r.ts IS NOT NULL AND r.vc IS NOT NULL)
SELECT g.rule_from, g.rule_until, COALESCE(g.threshold, 0) AS threshold, COUNT(*) AS readings,
       COUNT(*) FILTER (WHERE r.vc > COALESCE(g.threshold, 0)) AS alerts
FROM r LEFT JOIN ranges g ON r.rule_from = g.rule_from
GROUP BY ALL
