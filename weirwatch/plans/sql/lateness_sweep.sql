WITH lateness AS (
    SELECT epoch_us(max(sent_at) OVER (PARTITION BY run_id, partition_no ORDER BY msg_offset))
           - epoch_us(sent_at) AS late_us
    FROM sensor_messages
)
SELECT max_lateness_s, too_late, messages, too_late / nullif(messages, 0) AS too_late_share
FROM (
    SELECT max_lateness_s,
           (SELECT count(*) FROM lateness WHERE late_us > max_lateness_s * 1e6) AS too_late,
           (SELECT count(*) FROM lateness) AS messages
    FROM unnest([0, 1, 5, 60, 600, 3600, 21600, 86400]) AS limits(max_lateness_s)
)
