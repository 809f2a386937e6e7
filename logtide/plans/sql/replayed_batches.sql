-- Stored count batches with two or more distinct write attempts.
SELECT run_id, batch_id,
       count(DISTINCT written_at) AS attempts,
       min(written_at) AS first_written_at,
       max(written_at) AS last_written_at
FROM minute_partials
GROUP BY run_id, batch_id
HAVING count(DISTINCT written_at) >= 2
