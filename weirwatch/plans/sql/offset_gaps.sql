SELECT run_id, partition_no,
       lag(msg_offset, 1, -1) OVER (PARTITION BY run_id, partition_no ORDER BY msg_offset) + 1 AS first_missing,
       msg_offset - 1 AS last_missing, msg_offset - first_missing AS missing,
       if(first_missing = 0, 'aged_out', 'hole') AS kind
FROM sensor_messages
QUALIFY missing > 0
