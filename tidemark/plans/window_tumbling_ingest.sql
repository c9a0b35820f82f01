-- Rows and level sum per sensor in 10 s tumbling arrival-time windows.
SELECT id, time_bucket(INTERVAL 10 SECOND, ingest_time) AS window_start,
       time_bucket(INTERVAL 10 SECOND, ingest_time) + INTERVAL 10 SECOND AS window_end,
       COUNT(*) AS cnt, CAST(SUM(vc) AS BIGINT) AS sum_vc
FROM readings WHERE id IS NOT NULL GROUP BY ALL
