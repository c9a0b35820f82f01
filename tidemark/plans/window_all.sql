-- All sensors together in 10 s tumbling windows.
SELECT ts - ts % 10 AS window_start, ts - ts % 10 + 10 AS window_end,
       COUNT(*) AS cnt, CAST(SUM(vc) AS BIGINT) AS sum_vc, MAX(vc) AS max_vc
FROM readings WHERE ts BETWEEN 1000000000 AND 9999999999 GROUP BY ALL
