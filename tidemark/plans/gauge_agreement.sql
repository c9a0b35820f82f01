-- Differences of the hourly mean levels of every two sensors of a site.
WITH hourly AS (
  SELECT id, ts - ts % 3600 AS hour, avg(vc) AS level FROM readings
  WHERE id IS NOT NULL AND vc IS NOT NULL AND ts BETWEEN 1000000000 AND 9999999999 GROUP BY ALL),
levels AS (
  SELECT s.site_id, h.* FROM hourly h JOIN (SELECT DISTINCT sensor_id, site_id FROM sensor_sites) s ON s.sensor_id = h.id)
SELECT a.site_id, a.id AS sensor_a, b.id AS sensor_b, count(*) AS hours,
       avg(abs(a.level - b.level)) AS mean_diff, max(abs(a.level - b.level)) AS max_diff
FROM levels a JOIN levels b ON a.site_id = b.site_id AND a.hour = b.hour AND a.id < b.id GROUP BY ALL
