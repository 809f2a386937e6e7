-- Messages more than 60 seconds older than the greatest timestamp at a lower offset of their partition.
WITH m AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp" FROM topic_log
), p AS (
  SELECT *, max("timestamp") OVER (
    PARTITION BY topic, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM m
)
SELECT topic, "partition", "offset", "timestamp", prior_max,
       epoch_us(prior_max) - epoch_us("timestamp") AS lateness_us
FROM p
WHERE epoch_us(prior_max) - epoch_us("timestamp") > 60000000
