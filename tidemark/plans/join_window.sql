-- Levels and flows of one sensor in the same 10 s window.
SELECT l.id, l.ts - l.ts % 10 AS window_start, l.seq AS left_seq, l.ts AS left_ts,
       r.seq AS right_seq, r.ts AS right_ts, r.flow
FROM readings l JOIN flow_readings r
  ON l.id = r.id AND l.ts - l.ts % 10 = r.ts - r.ts % 10
WHERE l.ts BETWEEN 1000000000 AND 9999999999 AND r.ts BETWEEN 1000000000 AND 9999999999
