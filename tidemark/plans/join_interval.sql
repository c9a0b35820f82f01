-- Each level with the flows of its sensor within -2..+2 seconds.
SELECT l.id, l.seq AS left_seq, l.ts AS left_ts, r.seq AS right_seq, r.ts AS right_ts, r.flow
FROM readings l JOIN flow_readings r
  ON l.id = r.id AND r.ts BETWEEN l.ts - 2 AND l.ts + 2
WHERE l.ts BETWEEN 1000000000 AND 9999999999 AND r.ts BETWEEN 1000000000 AND 9999999999
