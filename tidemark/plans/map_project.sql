-- Each reading mapped to its sensor name.
SELECT seq, id FROM readings
