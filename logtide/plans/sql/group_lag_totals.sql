-- Per consumer group: partitions, committed partitions, summed lag and unread offsets.
WITH report AS (
  WITH groups AS (SELECT DISTINCT group_id FROM offset_commits),
  pos AS (
    SELECT group_id, topic, "partition", committed_offset
    FROM offset_commits
    QUALIFY row_number() OVER (
      PARTITION BY group_id, topic, "partition" ORDER BY commit_ts DESC, committed_offset DESC) = 1
  ), offs AS (
    SELECT DISTINCT topic, "partition", "offset" FROM topic_log
  ), ends AS (
    SELECT topic, "partition", max("offset") + 1 AS end_offset FROM offs GROUP BY topic, "partition"
  ), pairs AS (
    SELECT g.group_id, e.topic, e."partition", e.end_offset, p.committed_offset
    FROM groups g CROSS JOIN ends e
    LEFT JOIN pos p ON p.group_id = g.group_id AND p.topic = e.topic AND p."partition" = e."partition"
  ), unread AS (
    SELECT pr.group_id, pr.topic, pr."partition", min(o."offset") AS first_unread, count(*) AS unread
    FROM pairs pr JOIN offs o ON o.topic = pr.topic AND o."partition" = pr."partition"
    WHERE o."offset" >= coalesce(pr.committed_offset, 0)
    GROUP BY pr.group_id, pr.topic, pr."partition"
  )
  SELECT pr.group_id, pr.topic, pr."partition", pr.committed_offset,
         coalesce(u.first_unread, pr.end_offset) AS next_offset,
         pr.end_offset,
         pr.end_offset - coalesce(u.first_unread, pr.end_offset) AS lag,
         coalesce(u.unread, 0) AS unread
  FROM pairs pr
  LEFT JOIN unread u ON u.group_id = pr.group_id AND u.topic = pr.topic AND u."partition" = pr."partition"
)
SELECT group_id, count(*) AS partitions, count(committed_offset) AS committed,
       sum(lag) AS lag, sum(unread) AS unread
FROM report
GROUP BY group_id
