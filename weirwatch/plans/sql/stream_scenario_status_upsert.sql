-- uses: forest_messages
SELECT treat_scenarioid AS scenario, count(*) OVER same AS messages,
       count(*) FILTER (prediction = 1) OVER same AS anomalies,
       sent_at, run_id, partition_no, msg_offset, probability, prediction
FROM forest_messages
WHERE isfinite(treat_scenarioid)
WINDOW same AS (PARTITION BY treat_scenarioid)
QUALIFY row_number() OVER (same ORDER BY sent_at DESC, run_id DESC, partition_no DESC, msg_offset DESC) = 1
