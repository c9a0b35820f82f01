-- Sum of each sensor's non-null levels over its readings so far (seq order).
SELECT seq, id, vc,
       CAST(SUM(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS sum_vc
FROM readings WHERE id IS NOT NULL
