-- Rows arriving when the watermark (delay 3 s) is past window end + 2 s.
WITH w AS (SELECT seq, id, ts, vc, MAX(CASE WHEN ts BETWEEN 1000000000 AND 9999999999 THEN ts END) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3 AS wm FROM readings)
SELECT seq, id, ts, vc, wm FROM w
WHERE id IS NOT NULL AND ts BETWEEN 1000000000 AND 9999999999 AND wm >= ts - ts % 10 + 10 + 2
