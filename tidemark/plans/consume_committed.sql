-- Messages outside transactions or in committed ones, before the first open transaction of their partition.
WITH ends AS (SELECT * FROM topic_log WHERE kind IN ('commit', 'abort')),
messages AS (
  SELECT m.*, e.kind AS outcome
  FROM (SELECT * FROM topic_log WHERE kind = 'message') m
  ASOF LEFT JOIN ends e
    ON m.topic_partition = e.topic_partition AND m.producer_id = e.producer_id AND m.topic_offset < e.topic_offset),
stable AS (
  SELECT topic_partition, min(topic_offset) AS first_open FROM messages
  WHERE producer_id IS NOT NULL AND outcome IS NULL GROUP BY topic_partition)
SELECT entry_id, topic_partition, topic_offset, value, written_at
FROM messages LEFT JOIN stable USING (topic_partition)
WHERE (producer_id IS NULL OR outcome = 'commit') AND (first_open IS NULL OR topic_offset < first_open)
