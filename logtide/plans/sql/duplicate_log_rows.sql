-- Per partition: offsets present more than once and rows beyond the first copy.
WITH per_offset AS (
  SELECT topic, "partition", "offset", count(*) AS n
  FROM topic_log
  GROUP BY topic, "partition", "offset"
)
SELECT topic, "partition",
       count(*) FILTER (WHERE n > 1) AS offsets_repeated,
       sum(n - 1) AS extra_rows
FROM per_offset
GROUP BY topic, "partition"
HAVING sum(n - 1) > 0
