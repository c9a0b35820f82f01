-- Timers at ts + 5 fired by the final watermark (max ts - 3 s - 1 ms).
SELECT DISTINCT id, ts + 5 AS deadline FROM readings
WHERE id IS NOT NULL AND ts BETWEEN 1000000000 AND 9999999999
  AND (ts + 5) * 1000 <= (SELECT MAX(ts) FROM readings WHERE ts BETWEEN 1000000000 AND 9999999999) * 1000 - 3001
