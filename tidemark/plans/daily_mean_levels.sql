-- Mean level per sensor and UTC day, weighted by how long each level stood, at most a day.
WITH levels AS (
  SELECT id, ts, arg_min(vc, seq) AS vc FROM readings
  WHERE id IS NOT NULL AND vc IS NOT NULL AND ts BETWEEN 1000000000 AND 9999999999 GROUP BY id, ts),
stood AS (
  SELECT *, least(ts + 86400, coalesce(lead(ts) OVER (PARTITION BY id ORDER BY ts), ts + 86400)) AS until FROM levels),
parts AS (
  SELECT *, unnest(range(ts - ts % 86400, until, 86400)) AS start FROM stood),
weighed AS (SELECT *, least(until, start + 86400) - greatest(ts, start) AS s FROM parts)
SELECT id, CAST(make_timestamp(start * 1000000) AS DATE) AS day, CAST(sum(s) AS BIGINT) AS seconds, sum(vc * s) / sum(s) AS mean_vc
FROM weighed GROUP BY ALL
