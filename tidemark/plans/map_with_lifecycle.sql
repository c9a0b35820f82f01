-- Each level mapped to level + 1.
SELECT seq, vc + 1 AS value FROM readings
