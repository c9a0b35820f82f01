-- Per sensor and window: the level sum (from 0) as decimal text.
SELECT id, ts - ts % 10 AS window_start, ts - ts % 10 + 10 AS window_end,
       CAST(COALESCE(SUM(vc), 0) AS VARCHAR) AS result
FROM readings WHERE id IS NOT NULL AND ts BETWEEN 1000000000 AND 9999999999 GROUP BY ALL
