-- Records so far per (source, kafka_partition) shard.
SELECT seq, source, kafka_partition,
       CAST(COUNT(*) OVER (PARTITION BY source, kafka_partition ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cnt
FROM readings
