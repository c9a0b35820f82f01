-- Full groups of 5 consecutive readings per sensor.
WITH r AS (
  SELECT id, seq, vc, (ROW_NUMBER() OVER (PARTITION BY id ORDER BY seq) - 1) // 5 AS window_no
  FROM readings WHERE id IS NOT NULL)
SELECT id, CAST(window_no AS BIGINT) AS window_no, MAX(seq) AS last_seq, CAST(SUM(vc) AS BIGINT) AS sum_vc
FROM r GROUP BY id, window_no HAVING COUNT(*) = 5
