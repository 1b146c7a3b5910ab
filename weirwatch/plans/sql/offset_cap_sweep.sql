-- uses: run_batches
SELECT max_offsets, count(DISTINCT run_id) AS runs, count(*) AS batches,
       count(*) FILTER (total_rows >= max_offsets) AS capped_batches, avg(latency_ms) AS mean_latency_ms,
       avg(rate) AS mean_rows_per_s, max(rate) AS peak_rows_per_s
FROM run_batches
WHERE max_offsets IS NOT NULL
GROUP BY max_offsets
