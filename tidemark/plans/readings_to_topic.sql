-- One unkeyed message per reading: the UTF-8 line id,ts,vc (null as text).
SELECT seq, encode(concat_ws(',', COALESCE(id, 'null'), COALESCE(CAST(ts AS VARCHAR), 'null'), COALESCE(CAST(vc AS VARCHAR), 'null'))) AS value
FROM readings
