-- Per sensor, arrivals at least 300 s after the sensor's previous arrival (seq order).
WITH r AS (
  SELECT id, seq, ingest_time,
         LAG(seq) OVER (PARTITION BY id ORDER BY seq) AS prev_seq,
         LAG(ingest_time) OVER (PARTITION BY id ORDER BY seq) AS prev_t
  FROM readings WHERE id IS NOT NULL)
SELECT id, seq, prev_seq, ingest_time AS arrived_at,
       CAST((epoch_us(ingest_time) - epoch_us(prev_t)) / 1000000.0 AS DOUBLE) AS gap_seconds
FROM r WHERE prev_seq IS NOT NULL AND epoch_us(ingest_time) - epoch_us(prev_t) >= 300000000
