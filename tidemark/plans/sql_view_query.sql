-- Sensors whose sum of levels above 5 exceeds 10000.
SELECT id, sum_vc FROM (
  SELECT id, CAST(SUM(vc) AS BIGINT) AS sum_vc FROM readings WHERE vc > 5 GROUP BY id)
WHERE sum_vc > 10000
