-- uses: standing
WITH starts AS (
    SELECT run_id, logged_at - to_milliseconds(latency_ms) AS began, min(batch_id) AS batch_id,
           arg_min(logged_at, batch_id) AS ended
    FROM standing
    WHERE total_rows > 0
    GROUP BY ALL
)
SELECT m.run_id, partition_no, msg_offset, batch_id, epoch_us(ended) - epoch_us(sent_at) AS delay_us
FROM sensor_messages AS m ASOF LEFT JOIN starts AS s ON m.run_id = s.run_id AND m.sent_at <= s.began
