-- Count of the sensor's readings so far with this same level.
SELECT seq, id, vc,
       CAST(COUNT(*) OVER (PARTITION BY id, vc ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cnt
FROM readings WHERE id IS NOT NULL AND vc IS NOT NULL
