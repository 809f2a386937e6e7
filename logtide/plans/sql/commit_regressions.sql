-- Commits whose offset is below that of the commit right before them.
WITH d AS (
  SELECT DISTINCT group_id, topic, "partition", committed_offset, commit_ts FROM offset_commits
), p AS (
  SELECT *, lag(committed_offset) OVER (
    PARTITION BY group_id, topic, "partition" ORDER BY commit_ts, committed_offset) AS previous_offset
  FROM d
)
SELECT group_id, topic, "partition", commit_ts, committed_offset, previous_offset
FROM p
WHERE committed_offset < previous_offset
