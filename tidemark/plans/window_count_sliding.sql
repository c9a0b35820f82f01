-- At every 2nd reading of a sensor, the last 5 readings.
WITH r AS (
  SELECT id, seq, ROW_NUMBER() OVER w1 AS n,
         COUNT(*) OVER w5 AS cnt, SUM(vc) OVER w5 AS sum_vc
  FROM readings WHERE id IS NOT NULL
  WINDOW w1 AS (PARTITION BY id ORDER BY seq),
         w5 AS (PARTITION BY id ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW))
SELECT id, seq, CAST(cnt AS BIGINT) AS cnt, CAST(sum_vc AS BIGINT) AS sum_vc FROM r WHERE n % 2 = 0
