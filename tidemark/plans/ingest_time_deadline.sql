-- Wall-clock timers 5 s after each arrival, one per (sensor, time).
SELECT DISTINCT id, ingest_time + INTERVAL 5 SECOND AS fire_time FROM readings WHERE id IS NOT NULL
