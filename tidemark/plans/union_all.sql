-- Levels and flows as one measurement stream.
SELECT seq, id, ts, vc AS value FROM readings
UNION ALL SELECT seq, id, ts, flow FROM flow_readings
