-- Event-time progress and idleness per feed, and overall progress.
WITH s AS (
  SELECT source, MAX(CASE WHEN ts BETWEEN 1000000000 AND 9999999999 THEN ts END) AS max_ts, MAX(ingest_time) AS last_ingest
  FROM readings GROUP BY source),
f AS (SELECT s.*, s.last_ingest < (SELECT MAX(last_ingest) FROM s) - INTERVAL 5 SECOND AS idle FROM s)
SELECT source, max_ts, last_ingest, idle, (SELECT MIN(max_ts) FROM f WHERE NOT idle) AS progress FROM f
