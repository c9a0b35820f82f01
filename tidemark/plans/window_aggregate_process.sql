-- Per sensor and window: real row count and level sum.
SELECT id, ts - ts % 10 AS window_start, ts - ts % 10 + 10 AS window_end,
       COUNT(*) AS cnt, CAST(SUM(vc) AS BIGINT) AS sum_vc
FROM readings WHERE id IS NOT NULL AND ts BETWEEN 1000000000 AND 9999999999 GROUP BY ALL
