-- Maximal runs of absent offsets between the least and greatest offset of a partition.
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_log),
n AS (
  SELECT topic, "partition", "offset",
         lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt
  FROM o
)
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt AS gap_end, nxt - "offset" - 1 AS missing
FROM n
WHERE nxt > "offset" + 1
