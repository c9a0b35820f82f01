-- Sensor one gives its level; sensor two gives its ts then its level.
SELECT seq, 0 AS pos, CAST(vc AS BIGINT) AS value FROM readings WHERE id = 'wl-00-00001'
UNION ALL SELECT seq, 0, ts FROM readings WHERE id = 'wl-00-00002'
UNION ALL SELECT seq, 1, CAST(vc AS BIGINT) FROM readings WHERE id = 'wl-00-00002'
