-- Java String.hashCode of each distinct sensor name (UTF-16 units, 32-bit).
WITH RECURSIVE ids AS (SELECT DISTINCT id FROM readings WHERE id IS NOT NULL),
u AS (
  SELECT id, CASE WHEN id = '' THEN []::INTEGER[] ELSE flatten(list_transform(string_split(id, ''), lambda c:
           CASE WHEN unicode(c) > 65535
                THEN [55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)]
                ELSE [unicode(c)] END)) END AS units
  FROM ids),
rec(id, units, i, h) AS (
  SELECT id, units, 0, CAST(0 AS BIGINT) FROM u
  UNION ALL
  SELECT id, units, i + 1, (31 * h + units[i + 1]) % 4294967296 FROM rec WHERE i < len(units)),
hashes AS (
  SELECT id, CAST(CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END AS INTEGER) AS hash
  FROM rec WHERE i = len(units))
SELECT id, hash FROM hashes
