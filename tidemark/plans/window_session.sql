-- Per-sensor sessions: covers [ts, ts+5) that overlap or touch merge.
WITH r AS (
  SELECT id, seq, ts, vc,
         MAX(ts + 5) OVER (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM readings WHERE id IS NOT NULL AND ts BETWEEN 1000000000 AND 9999999999),
s AS (
  SELECT *, SUM(CASE WHEN reach IS NULL OR ts > reach THEN 1 ELSE 0 END)
              OVER (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sn
  FROM r)
SELECT id, MIN(ts) AS session_start, MAX(ts) + 5 AS session_end, COUNT(*) AS cnt, CAST(SUM(vc) AS BIGINT) AS sum_vc
FROM s GROUP BY id, sn
