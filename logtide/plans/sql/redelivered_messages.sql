-- Sends repeated at different offsets of one partition: equal key, value and timestamp.
WITH m AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "key", "value", "timestamp"
  FROM topic_log
)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS copies
FROM m
GROUP BY topic, "partition", "key", "value", "timestamp"
HAVING count(*) >= 2
