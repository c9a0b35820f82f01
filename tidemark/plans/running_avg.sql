-- Mean of each sensor's non-null levels over its readings so far.
SELECT seq, id, vc,
       CAST(AVG(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS avg_vc
FROM readings WHERE id IS NOT NULL
