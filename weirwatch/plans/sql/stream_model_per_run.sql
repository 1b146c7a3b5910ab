-- uses: messages AS inputs, verdicts
WITH chosen AS (
    SELECT run_id, lower(trim(model_name, ' ')) AS name
    FROM load_runs
    WHERE name IN ('logistic', 'forest', 'boosted', 'network')
)
SELECT run_id, partition_no, msg_offset, model_name, name IS NULL AS defaulted, prediction,
       if(prediction = 1, 'anomaly', 'normal') AS route
FROM verdicts LEFT JOIN chosen USING (run_id)
WHERE model_name = coalesce(name, 'forest')
