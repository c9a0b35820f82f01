-- Firings of 10 s windows with 3 s delay and 2 s allowed lateness.
WITH w AS (SELECT seq, id, ts, MAX(CASE WHEN ts BETWEEN 1000000000 AND 9999999999 THEN ts END) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3 AS wm FROM readings),
r AS (SELECT seq, id, ts - ts % 10 AS ws, ts - ts % 10 + 10 AS we, wm FROM w WHERE id IS NOT NULL AND ts BETWEEN 1000000000 AND 9999999999),
c AS (SELECT *, CASE WHEN wm IS NULL OR wm < we THEN 'on' WHEN wm < we + 2 THEN 'rev' ELSE 'late' END AS cls FROM r),
ontime AS (SELECT id, ws, we, COUNT(*) AS n FROM c WHERE cls = 'on' GROUP BY ALL),
firsts AS (
  SELECT o.id, o.ws, o.we,
         (SELECT MIN(seq) FROM readings x WHERE x.ts BETWEEN 1000000000 AND 9999999999 AND x.ts >= o.we + 3) AS fire_seq, o.n AS cnt
  FROM ontime o),
revs AS (
  SELECT c.id, c.ws, c.we, c.seq AS fire_seq,
         COALESCE(o.n, 0) + ROW_NUMBER() OVER (PARTITION BY c.id, c.ws ORDER BY c.seq) AS cnt
  FROM c LEFT JOIN ontime o USING (id, ws, we) WHERE c.cls = 'rev')
SELECT id, ws AS window_start, we AS window_end, fire_seq, CAST(cnt AS BIGINT) AS cnt FROM firsts
UNION ALL
SELECT id, ws, we, fire_seq, CAST(cnt AS BIGINT) FROM revs
