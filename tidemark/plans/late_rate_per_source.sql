-- Per feed and arrival hour: valid readings and how many were late.
WITH w AS (SELECT source, ts, ingest_time, MAX(CASE WHEN ts BETWEEN 1000000000 AND 9999999999 THEN ts END) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) * 1000 - 3001 AS wm_ms FROM readings)
SELECT source, time_bucket(INTERVAL 1 HOUR, ingest_time) AS hour_start, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE ts * 1000 <= wm_ms) AS late
FROM w WHERE ts BETWEEN 1000000000 AND 9999999999 GROUP BY ALL
