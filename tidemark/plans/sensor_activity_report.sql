-- Per sensor: deliveries, messages, re-deliveries, bad ts, null levels, too-late rows, ts range.
WITH w AS (SELECT *, MAX(CASE WHEN ts BETWEEN 1000000000 AND 9999999999 THEN ts END) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3 AS wm FROM readings)
SELECT id, COUNT(*) AS rows,
       COUNT(DISTINCT (source, kafka_partition, kafka_offset)) AS messages,
       COUNT(*) - COUNT(DISTINCT (source, kafka_partition, kafka_offset)) AS redelivered,
       COUNT(*) FILTER (WHERE ts IS NULL OR NOT (ts BETWEEN 1000000000 AND 9999999999)) AS bad_ts,
       COUNT(*) FILTER (WHERE vc IS NULL) AS null_vc,
       COUNT(*) FILTER (WHERE ts BETWEEN 1000000000 AND 9999999999 AND wm >= ts - ts % 10 + 12) AS too_late,
       MIN(CASE WHEN ts BETWEEN 1000000000 AND 9999999999 THEN ts END) AS first_ts,
       MAX(CASE WHEN ts BETWEEN 1000000000 AND 9999999999 THEN ts END) AS last_ts
FROM w WHERE id IS NOT NULL GROUP BY id
