-- Per sensor and window: every row (seq, ts, vc) ordered by seq.
SELECT id, ts - ts % 10 AS window_start, ts - ts % 10 + 10 AS window_end,
       COUNT(*) AS cnt, LIST({'seq': seq, 'ts': ts, 'vc': vc} ORDER BY seq) AS rows
FROM readings WHERE id IS NOT NULL AND ts BETWEEN 1000000000 AND 9999999999 GROUP BY ALL
