-- Every message with a valid time once, numbered by event time and arrival.
WITH m AS (
  SELECT DISTINCT ON (source, kafka_partition, kafka_offset) * FROM readings
  ORDER BY source, kafka_partition, kafka_offset, seq)
SELECT row_number() OVER (ORDER BY ts, seq) AS pos, seq, id, ts, vc
FROM m WHERE ts BETWEEN 1000000000 AND 9999999999
