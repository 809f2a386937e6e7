-- Current committed offset of each group and partition: latest commit_ts, ties to the greatest offset.
SELECT group_id, topic, "partition", committed_offset, commit_ts
FROM offset_commits
QUALIFY row_number() OVER (
  PARTITION BY group_id, topic, "partition"
  ORDER BY commit_ts DESC, committed_offset DESC) = 1
