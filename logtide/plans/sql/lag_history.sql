-- Per distinct commit: one past the greatest offset produced by commit time, and the lag then.
WITH c AS (
  SELECT DISTINCT group_id, topic, "partition", committed_offset, commit_ts FROM offset_commits
), m AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_log
)
SELECT c.group_id, c.topic, c."partition", c.commit_ts, c.committed_offset,
       max(m."offset") + 1 AS end_offset_at_commit,
       max(m."offset") + 1 - c.committed_offset AS lag
FROM c
LEFT JOIN m ON m.topic = c.topic AND m."partition" = c."partition" AND m."timestamp" <= c.commit_ts
GROUP BY c.group_id, c.topic, c."partition", c.commit_ts, c.committed_offset
