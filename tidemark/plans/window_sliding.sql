-- Rows and level sum per sensor in 10 s windows sliding by 5 s.
WITH x AS (
  SELECT id, vc, ts - ts % 5 AS s FROM readings WHERE id IS NOT NULL AND ts BETWEEN 1000000000 AND 9999999999
  UNION ALL
  SELECT id, vc, ts - ts % 5 - 5 FROM readings WHERE id IS NOT NULL AND ts BETWEEN 1000000000 AND 9999999999)
SELECT id, s AS window_start, s + 10 AS window_end, COUNT(*) AS cnt, CAST(SUM(vc) AS BIGINT) AS sum_vc
FROM x GROUP BY ALL
