-- Even and odd branches; % keeps the sign of the level.
SELECT seq, 'even' AS branch, vc FROM readings WHERE vc % 2 = 0
UNION ALL SELECT seq, 'odd', vc FROM readings WHERE vc % 2 = 1
