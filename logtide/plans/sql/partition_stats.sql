-- Rows, distinct messages, offset range, time range and distinct keys per partition.
SELECT topic, "partition",
       count(*) AS log_rows,
       count(DISTINCT "offset") AS messages,
       min("offset") AS first_offset,
       max("offset") + 1 AS end_offset,
       min("timestamp") AS min_ts,
       max("timestamp") AS max_ts,
       count(DISTINCT "key") AS distinct_keys
FROM topic_log
GROUP BY topic, "partition"
