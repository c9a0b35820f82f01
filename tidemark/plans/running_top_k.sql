-- The 3 largest levels so far per sensor, descending, duplicates kept.
SELECT seq, id,
       list_slice(list_reverse(list_sort(list_filter(
         LIST(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         lambda x: x IS NOT NULL))), 1, 3) AS top
FROM readings WHERE id IS NOT NULL
