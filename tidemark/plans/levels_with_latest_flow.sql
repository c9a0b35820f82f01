-- Each reading with the latest flow of its sensor up to its own second.
WITH flows AS (
  SELECT id, ts, max(seq) AS seq, arg_max(flow, seq) AS flow FROM flow_readings
  WHERE id IS NOT NULL AND flow IS NOT NULL AND ts BETWEEN 1000000000 AND 9999999999 GROUP BY id, ts)
SELECT r.seq, r.id, r.ts, r.vc, f.seq AS flow_seq, f.ts AS flow_ts, f.flow
FROM (SELECT * FROM readings WHERE id IS NOT NULL AND ts BETWEEN 1000000000 AND 9999999999) r
ASOF LEFT JOIN flows f ON r.id = f.id AND r.ts >= f.ts
