-- uses: forest_messages
SELECT run_id, time_bucket(INTERVAL 5 SECOND, sent_at) AS window_start, count(*) AS total_rows,
       count(*) FILTER (prediction = 0) AS normal_rows, count(*) FILTER (prediction = 1) AS anomaly_rows,
       count(*) / 5 AS input_rows_per_s, avg(prediction) AS anomaly_share
FROM forest_messages
GROUP BY ALL
