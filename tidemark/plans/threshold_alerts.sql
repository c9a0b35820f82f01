-- Every reading on main; levels above 10 also as a warning.
SELECT seq, 'main' AS output, id, vc FROM readings
UNION ALL SELECT seq, 'warning', id, vc FROM readings WHERE vc > 10
