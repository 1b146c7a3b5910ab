-- uses: standing
SELECT run_id, count(*) AS batches, sum(s.total_rows)::BIGINT AS total_rows,
       sum(normal_rows)::BIGINT AS normal_rows, sum(anomaly_rows)::BIGINT AS anomaly_rows,
       avg(latency_ms) AS mean_latency_ms, median(latency_ms) AS median_latency_ms,
       min(latency_ms) AS min_latency_ms, max(latency_ms) AS max_latency_ms,
       avg(rate) AS mean_rows_per_s, max(rate) AS peak_rows_per_s,
       if(sum(latency_ms) > 0, 1000 * sum(s.total_rows) / sum(latency_ms), 0) AS busy_rows_per_s,
       avg(s.total_rows / 5) AS mean_input_rows_per_s
FROM standing AS s
WHERE s.total_rows > 0
GROUP BY run_id
