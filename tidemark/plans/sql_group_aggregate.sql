-- Sum of levels above 5 per sensor (null id is one group).
SELECT id, CAST(SUM(vc) AS BIGINT) AS sum_vc FROM readings WHERE vc > 5 GROUP BY id
