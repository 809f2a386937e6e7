-- Committed, next and end offset and lag of the group ingest-main on every partition.
WITH pos AS (
  SELECT topic, "partition", committed_offset
  FROM offset_commits
  WHERE group_id = 'ingest-main'
  QUALIFY row_number() OVER (
    PARTITION BY topic, "partition" ORDER BY commit_ts DESC, committed_offset DESC) = 1
), ends AS (
  SELECT topic, "partition", max("offset") + 1 AS end_offset FROM topic_log GROUP BY topic, "partition"
), first_unread AS (
  SELECT l.topic, l."partition", min(l."offset") AS first_unread
  FROM topic_log l LEFT JOIN pos p ON l.topic = p.topic AND l."partition" = p."partition"
  WHERE l."offset" >= coalesce(p.committed_offset, 0)
  GROUP BY l.topic, l."partition"
)
SELECT e.topic, e."partition", p.committed_offset,
       coalesce(f.first_unread, e.end_offset) AS next_offset,
       e.end_offset,
       e.end_offset - coalesce(f.first_unread, e.end_offset) AS lag
FROM ends e
LEFT JOIN pos p ON e.topic = p.topic AND e."partition" = p."partition"
LEFT JOIN first_unread f ON e.topic = f.topic AND e."partition" = f."partition"
