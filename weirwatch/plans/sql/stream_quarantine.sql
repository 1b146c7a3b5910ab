-- uses: forest_messages
WITH checked AS (
    SELECT *, CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'no_payload'
                   WHEN malformed THEN 'malformed'
                   WHEN len([v FOR v IN x IF isfinite(v)]) < 16 THEN 'bad_feature' END AS reason
    FROM forest_messages
)
SELECT run_id, partition_no, msg_offset, if(reason IS NULL, route, 'quarantine') AS route, reason,
       CASE WHEN reason IS NULL THEN prediction END AS prediction
FROM checked
