SELECT *, row_number() OVER (ORDER BY run_id, partition_no, msg_offset) AS id,
       CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS object
FROM (SELECT *, try(decode(payload)) AS text FROM sensor_messages)
