-- Rows and level sum per sensor in 10 s arrival-time windows sliding by 5 s.
WITH x AS (
  SELECT id, vc, time_bucket(INTERVAL 5 SECOND, ingest_time) AS s FROM readings WHERE id IS NOT NULL
  UNION ALL
  SELECT id, vc, time_bucket(INTERVAL 5 SECOND, ingest_time) - INTERVAL 5 SECOND FROM readings WHERE id IS NOT NULL)
SELECT id, s AS window_start, s + INTERVAL 10 SECOND AS window_end, COUNT(*) AS cnt, CAST(SUM(vc) AS BIGINT) AS sum_vc
FROM x GROUP BY ALL
