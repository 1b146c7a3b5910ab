-- uses: run_batches
SELECT model_name, cores, count(*) AS batches,
       CASE WHEN count(DISTINCT total_rows) > 1 THEN regr_intercept(latency_ms, total_rows) END AS fixed_ms,
       CASE WHEN count(DISTINCT total_rows) > 1 THEN regr_slope(latency_ms, total_rows) END AS ms_per_row,
       CASE WHEN ms_per_row > 0 AND fixed_ms < 5000 THEN (5000 - fixed_ms) / ms_per_row / 5 END
           AS sustainable_rows_per_s
FROM run_batches
WHERE latency_ms > 0 AND model_name IS NOT NULL AND cores > 0
GROUP BY model_name, cores
