-- Per sensor and event-time hour, statistics over distinct messages.
WITH m AS (
  SELECT DISTINCT ON (source, kafka_partition, kafka_offset) * FROM readings
  ORDER BY source, kafka_partition, kafka_offset, seq)
SELECT id, ts - ts % 3600 AS hour_start, COUNT(*) AS cnt, MIN(vc) AS min_vc, MAX(vc) AS max_vc,
       CAST(AVG(vc) AS DOUBLE) AS avg_vc
FROM m WHERE id IS NOT NULL AND ts BETWEEN 1000000000 AND 9999999999 GROUP BY ALL
