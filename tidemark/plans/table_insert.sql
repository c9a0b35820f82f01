-- The per-sensor sums of levels above 5, as inserted into the sink table.
SELECT id, CAST(SUM(vc) AS BIGINT) AS sum_vc FROM readings WHERE vc > 5 GROUP BY id
