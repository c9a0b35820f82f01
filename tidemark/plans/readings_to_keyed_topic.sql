-- One message per reading keyed by the text before the first comma.
WITH l AS (SELECT seq, concat_ws(',', COALESCE(id, 'null'), COALESCE(CAST(ts AS VARCHAR), 'null'), COALESCE(CAST(vc AS VARCHAR), 'null')) AS line FROM readings)
SELECT seq, encode(split_part(line, ',', 1)) AS key, encode(line) AS value FROM l
