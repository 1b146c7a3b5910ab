-- uses: standing, log_lines
SELECT run_id, batch_id, logged_at, total_rows, normal_rows, anomaly_rows, latency_ms,
       CASE WHEN is_stored THEN 'kept' WHEN bool_or(is_stored) OVER batch THEN 'updated'
            ELSE 'inserted' END AS action
FROM (
    SELECT *, true AS is_stored FROM standing
    UNION ALL BY NAME SELECT *, false AS is_stored FROM log_lines WHERE valid
)
WINDOW batch AS (PARTITION BY run_id, batch_id)
QUALIFY row_number() OVER (
    batch ORDER BY logged_at DESC, latency_ms DESC, total_rows DESC, normal_rows DESC,
    anomaly_rows DESC, is_stored DESC
) = 1
