-- Fold per sensor: ts of the newest reading, levels added up.
SELECT seq, id, ts,
       CAST(SUM(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS sum_vc
FROM readings WHERE id IS NOT NULL
