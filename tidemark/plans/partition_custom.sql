-- Partition chosen by rule: kafka_partition modulo 4, never negative.
SELECT seq, kafka_partition, CAST(((kafka_partition % 4) + 4) % 4 AS INTEGER) AS partition FROM readings
