-- Per-sensor sessions where each reading covers [ts, ts+vc).
WITH r AS (
  SELECT id, seq, ts, vc,
         MAX(ts + vc) OVER (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM readings WHERE id IS NOT NULL AND ts BETWEEN 1000000000 AND 9999999999 AND vc > 0),
s AS (
  SELECT *, SUM(CASE WHEN reach IS NULL OR ts > reach THEN 1 ELSE 0 END)
              OVER (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sn
  FROM r)
SELECT id, MIN(ts) AS session_start, MAX(ts + vc) AS session_end, COUNT(*) AS cnt
FROM s GROUP BY id, sn
