-- Interval join of on-time rows; rows behind the join watermark diverted.
WITH u AS (
  SELECT 'L' AS side, seq, id, ts, CAST(NULL AS INTEGER) AS flow FROM readings
  UNION ALL
  SELECT 'R', seq, id, ts, flow FROM flow_readings),
w AS (
  SELECT *,
    MAX(CASE WHEN side = 'L' AND ts BETWEEN 1000000000 AND 9999999999 THEN ts END) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wl,
    MAX(CASE WHEN side = 'R' AND ts BETWEEN 1000000000 AND 9999999999 THEN ts END) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wr
  FROM u),
t AS (
  SELECT *, COALESCE(ts < LEAST(wl, wr) - 3, false) AS late FROM w
  WHERE id IS NOT NULL AND ts BETWEEN 1000000000 AND 9999999999)
SELECT 'match' AS kind, l.id, l.seq AS left_seq, l.ts AS left_ts, r.seq AS right_seq, r.ts AS right_ts, r.flow
FROM t l JOIN t r ON l.side = 'L' AND r.side = 'R' AND NOT l.late AND NOT r.late
  AND l.id = r.id AND r.ts BETWEEN l.ts - 2 AND l.ts + 2
UNION ALL
SELECT 'left_late', id, seq, ts, NULL, NULL, NULL FROM t WHERE side = 'L' AND late
UNION ALL
SELECT 'right_late', id, NULL, NULL, seq, ts, flow FROM t WHERE side = 'R' AND late
