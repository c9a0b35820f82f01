-- Every reading with every registry link of its sensor (exact id match).
SELECT r.seq, s.link_id, r.id, r.vc, s.site_id
FROM readings r JOIN sensor_sites s ON r.id = s.sensor_id
