-- Two most frequent levels per 10 s / 5 s window, late rows left out.
WITH w AS (SELECT seq, ts, vc, MAX(CASE WHEN ts BETWEEN 1000000000 AND 9999999999 THEN ts END) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3 AS wm FROM readings),
r AS (SELECT * FROM w WHERE ts BETWEEN 1000000000 AND 9999999999 AND vc IS NOT NULL),
x AS (SELECT vc, wm, ts - ts % 5 AS s FROM r UNION ALL SELECT vc, wm, ts - ts % 5 - 5 FROM r),
k AS (SELECT s AS window_start, s + 10 AS window_end, vc, COUNT(*) AS cnt FROM x WHERE wm IS NULL OR wm < s + 10 GROUP BY ALL),
rk AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY window_end ORDER BY cnt DESC, vc ASC) AS rnk FROM k)
SELECT window_end, CAST(rnk AS INTEGER) AS rnk, vc, cnt FROM rk WHERE rnk <= 2
