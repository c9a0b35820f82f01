-- The rows a per-task sink receives: every reading once.
SELECT seq, id, ts, vc FROM readings
