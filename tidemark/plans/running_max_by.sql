-- The reading with the highest level so far (earliest seq wins ties).
WITH r AS (
  SELECT seq, id,
         MAX(CASE WHEN vc IS NOT NULL THEN {'m': vc, 'tie': -seq, 'o': seq, 'c': ts} END)
           OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b
  FROM readings WHERE id IS NOT NULL)
SELECT seq, id, b.o AS best_seq, b.c AS ts, b.m AS vc FROM r
