-- Readings with ts after 2026-02-15 00:00 UTC (seconds, compared as numbers).
SELECT seq, id, ts, vc FROM readings WHERE ts > 1771113600
