-- Per site and event-time hour: readings, distinct sensors, mean level.
WITH links AS (SELECT DISTINCT sensor_id, site_id FROM sensor_sites)
SELECT l.site_id, r.ts - r.ts % 3600 AS hour_start, COUNT(*) AS cnt,
       COUNT(DISTINCT r.id) AS sensors, AVG(r.vc) AS avg_vc
FROM readings r JOIN links l ON r.id = l.sensor_id
WHERE r.ts BETWEEN 1000000000 AND 9999999999 GROUP BY ALL
