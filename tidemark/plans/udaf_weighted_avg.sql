-- Flow-weighted average level per sensor over pairs within 2 s.
SELECT l.id,
       CASE WHEN SUM(CAST(r.flow AS BIGINT)) <> 0
            THEN CAST(SUM(CAST(l.vc AS BIGINT) * r.flow) AS DOUBLE) / SUM(CAST(r.flow AS BIGINT)) END AS wavg,
       COUNT(*) AS pairs
FROM readings l JOIN flow_readings r
  ON l.id = r.id AND r.ts BETWEEN l.ts - 2 AND l.ts + 2
WHERE l.ts BETWEEN 1000000000 AND 9999999999 AND r.ts BETWEEN 1000000000 AND 9999999999 AND l.vc IS NOT NULL AND r.flow IS NOT NULL
GROUP BY l.id
