-- Threshold alerts with every site link of their sensor (null when none).
WITH rules AS (
  SELECT rule_seq, effective_ts,
         TRY_CAST(CASE WHEN regexp_matches(translate(value, '{unicode_digits}', '{unicode_digit_values}'), '^[+-]?[0-9]+$')
                  THEN translate(value, '{unicode_digits}', '{unicode_digit_values}') END AS INTEGER) AS threshold
  FROM thresholds),
winners AS (
  SELECT effective_ts, arg_max(threshold, rule_seq) AS threshold
  FROM rules WHERE threshold IS NOT NULL GROUP BY effective_ts),
alerts AS (
  SELECT r.seq, r.id, r.ts, r.vc,
         COALESCE((SELECT arg_max(w.threshold, w.effective_ts) FROM winners w WHERE w.effective_ts <= r.ts), 0) AS threshold
  FROM readings r WHERE r.ts IS NOT NULL AND r.vc IS NOT NULL)
SELECT a.seq, a.id, a.vc, a.threshold, s.link_id, s.site_id, s.site_name
FROM alerts a LEFT JOIN sensor_sites s ON a.id = s.sensor_id
WHERE a.vc > a.threshold
