-- Threshold alerts of each site; more than 900 s without one ends an incident.
WITH m AS (
  SELECT DISTINCT ON (source, kafka_partition, kafka_offset) * FROM readings
  ORDER BY source, kafka_partition, kafka_offset, seq),
rules AS (
  SELECT rule_seq, effective_ts,
         TRY_CAST(CASE WHEN regexp_matches(translate(value, '{unicode_digits}', '{unicode_digit_values}'), '^[+-]?[0-9]+$')
                  THEN translate(value, '{unicode_digits}', '{unicode_digit_values}') END AS INTEGER) AS threshold
  FROM thresholds),
winners AS (
  SELECT effective_ts, arg_max(threshold, rule_seq) AS threshold
  FROM rules WHERE threshold IS NOT NULL GROUP BY effective_ts),
alerts AS (
  SELECT m.id, m.ts, m.vc
  FROM (SELECT * FROM m WHERE id IS NOT NULL AND vc IS NOT NULL AND ts BETWEEN 1000000000 AND 9999999999) m
  ASOF LEFT JOIN winners w ON m.ts >= w.effective_ts
  WHERE m.vc > COALESCE(w.threshold, 0)),
at_sites AS (
  SELECT s.site_id, a.* FROM alerts a JOIN (SELECT DISTINCT sensor_id, site_id FROM sensor_sites) s ON s.sensor_id = a.id),
marked AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY site_id ORDER BY ts) <= 900 THEN 0 ELSE 1 END AS begins FROM at_sites),
numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY site_id ORDER BY ts, begins DESC ROWS UNBOUNDED PRECEDING) AS incident FROM marked)
SELECT site_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS alerts, count(DISTINCT id) AS sensors, max(vc) AS max_vc
FROM numbered GROUP BY site_id, incident
