-- uses: forest_messages
WITH placed AS (
    SELECT *, min(msg_offset) FILTER (sent_at >= started_at) OVER (PARTITION BY run_id, partition_no) AS start_offset
    FROM forest_messages JOIN load_runs USING (run_id)
)
SELECT run_id, partition_no, start_offset,
       count(*) FILTER (start_offset IS NULL OR msg_offset < start_offset) AS skipped,
       count(*) FILTER (msg_offset >= start_offset) AS scored,
       count(*) FILTER (msg_offset >= start_offset AND prediction = 1) AS anomalies
FROM placed
GROUP BY ALL
