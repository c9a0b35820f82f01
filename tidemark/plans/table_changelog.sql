-- Changelog of the running level sum per sensor (null id is one group).
WITH r AS (
  SELECT seq, id,
         SUM(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s,
         SUM(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ps,
         ROW_NUMBER() OVER (PARTITION BY id ORDER BY seq) AS n
  FROM readings)
SELECT seq, '+I' AS op, id, CAST(s AS BIGINT) AS sum_vc FROM r WHERE n = 1
UNION ALL
SELECT seq, '-U', id, CAST(ps AS BIGINT) FROM r WHERE n > 1 AND s IS DISTINCT FROM ps
UNION ALL
SELECT seq, '+U', id, CAST(s AS BIGINT) FROM r WHERE n > 1 AND s IS DISTINCT FROM ps
