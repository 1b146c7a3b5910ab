-- uses: standing
WITH numbered AS (
    SELECT *, count(*) FILTER (latency_ms <= 5000) OVER (PARTITION BY run_id ORDER BY batch_id) AS streak
    FROM standing
)
SELECT run_id, min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id, count(*) AS batches,
       sum(total_rows)::BIGINT AS total_rows, sum(latency_ms - 5000)::BIGINT AS excess_ms
FROM numbered
WHERE latency_ms > 5000
GROUP BY run_id, streak
