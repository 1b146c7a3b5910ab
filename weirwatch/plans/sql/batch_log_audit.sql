-- uses: standing
WITH per_batch AS (
    SELECT run_id, batch_id, count(*) AS logged, count(DISTINCT l) AS different
    FROM batch_logs AS l
    GROUP BY run_id, batch_id
)
SELECT run_id, sum(logged)::BIGINT AS log_rows, sum(logged - different)::BIGINT AS copies,
       count(*) AS batches, max(batch_id) - min(batch_id) + 1 - count(*) AS missing_batches,
       count(*) FILTER (different > 1) AS retried_batches, count(*) - count(logged_at) AS incomplete_batches,
       count(*) FILTER (total_rows != normal_rows::HUGEINT + anomaly_rows) AS unbalanced_batches
FROM per_batch LEFT JOIN standing USING (run_id, batch_id)
GROUP BY run_id
