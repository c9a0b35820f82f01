-- Each reading routed to 'one', 'two' or 'main'.
SELECT seq, id, CASE WHEN id = 'wl-00-00001' THEN 'one' WHEN id = 'wl-00-00002' THEN 'two' ELSE 'main' END AS route
FROM readings
