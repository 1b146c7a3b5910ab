-- uses: run_batches
SELECT producers, if(lacks_one, 20, linger_ms) AS linger_ms, if(lacks_one, 64, batch_kb) AS batch_kb,
       CASE WHEN lacks_one THEN '1' WHEN acks = '-1' THEN 'all' ELSE acks END AS acks,
       count(DISTINCT run_id) AS runs, count(*) AS batches, avg(total_rows / 5) AS mean_input_rows_per_s,
       max(total_rows / 5) AS peak_input_rows_per_s, avg(latency_ms) AS mean_latency_ms
FROM (SELECT *, linger_ms IS NULL OR batch_kb IS NULL OR acks IS NULL AS lacks_one FROM run_batches)
WHERE producers IS NOT NULL
GROUP BY 1, 2, 3, 4
