-- Per sensor (null id one group), the two highest positive levels, repeats counted.
WITH r AS (
  SELECT id, vc, ROW_NUMBER() OVER (PARTITION BY id ORDER BY vc DESC) AS rn
  FROM readings WHERE vc > 0)
SELECT id, CAST(rn AS INTEGER) AS rnk, vc AS value FROM r WHERE rn <= 2
