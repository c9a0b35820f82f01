-- Each valid reading with the watermark (ms) it met and a late flag.
WITH w AS (SELECT seq, id, ts, MAX(CASE WHEN ts BETWEEN 1000000000 AND 9999999999 THEN ts END) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) * 1000 - 3001 AS wm_ms FROM readings)
SELECT seq, id, ts, wm_ms, COALESCE(ts * 1000 <= wm_ms, false) AS late FROM w WHERE ts BETWEEN 1000000000 AND 9999999999
