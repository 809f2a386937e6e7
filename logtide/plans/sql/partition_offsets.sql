-- End offset of every log partition: greatest offset present plus one.
SELECT topic, "partition", max("offset") + 1 AS end_offset
FROM topic_log
GROUP BY topic, "partition"
