-- Highest level so far; ts of the sensor's first reading.
SELECT seq, id,
       FIRST_VALUE(ts) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ts,
       MAX(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_vc
FROM readings WHERE id IS NOT NULL
