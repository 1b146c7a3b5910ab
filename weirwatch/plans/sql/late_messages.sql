SELECT run_id, partition_no, msg_offset, sent_at,
       max(sent_at) OVER (PARTITION BY run_id, partition_no ORDER BY msg_offset) AS seen_until,
       epoch_us(seen_until) - epoch_us(sent_at) AS late_us
FROM sensor_messages
QUALIFY late_us > 0
