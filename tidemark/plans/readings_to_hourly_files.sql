-- Every reading as a line in the folder of its UTC arrival hour.
SELECT strftime(ingest_time AT TIME ZONE 'UTC', '%Y-%m-%d %H') AS bucket,
       concat_ws(',', COALESCE(id, 'null'), COALESCE(CAST(ts AS VARCHAR), 'null'), COALESCE(CAST(vc AS VARCHAR), 'null')) AS line
FROM readings
