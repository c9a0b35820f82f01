-- Last stored level above 10 per sensor, expiring after 5 idle seconds.
WITH r AS (
  SELECT seq, id, vc, ingest_time,
         LAG(ingest_time) OVER (PARTITION BY id ORDER BY seq) AS prev_t
  FROM readings WHERE id IS NOT NULL),
f AS (
  SELECT *, (prev_t IS NULL OR ingest_time - prev_t >= INTERVAL 5 SECOND) AS reset FROM r),
g AS (
  SELECT *, SUM(CASE WHEN reset THEN 1 ELSE 0 END) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM f)
SELECT seq, id,
       CASE WHEN reset THEN NULL ELSE
         LAST_VALUE(CASE WHEN vc > 10 THEN vc END IGNORE NULLS)
           OVER (PARTITION BY id, run ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END AS prev_value
FROM g
