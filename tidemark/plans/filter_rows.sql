-- Readings of sensor wl-00-00001 (exact match).
SELECT seq, id, ts, vc FROM readings WHERE id = 'wl-00-00001'
