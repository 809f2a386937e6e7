-- One count per window from stored partials: each batch's last attempt, whole-row repeats once.
WITH d AS (SELECT DISTINCT * FROM minute_partials),
last_attempt AS (
  SELECT run_id, batch_id, max(written_at) AS last_written FROM minute_partials GROUP BY run_id, batch_id
)
SELECT d.window_start, d.window_end, sum(d.size) AS size
FROM d JOIN last_attempt a ON d.run_id = a.run_id AND d.batch_id = a.batch_id AND d.written_at = a.last_written
GROUP BY d.window_start, d.window_end
