-- The log without copies and re-sends: per sent message only its least offset.
WITH m AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_log
)
SELECT "key", "value", topic, "partition", "offset", "timestamp", "timestampType"
FROM m
QUALIFY "offset" = min("offset") OVER (PARTITION BY topic, "partition", "key", "value", "timestamp")
