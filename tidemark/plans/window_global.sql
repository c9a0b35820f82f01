-- Endless per-sensor window firing at every level above 100.
WITH r AS (
  SELECT seq, id, vc,
         COUNT(*) OVER w AS cnt, SUM(vc) OVER w AS sum_vc
  FROM readings WHERE id IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT seq, id, CAST(cnt AS BIGINT) AS cnt, CAST(sum_vc AS BIGINT) AS sum_vc FROM r WHERE vc > 100
