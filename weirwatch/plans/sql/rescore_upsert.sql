-- uses: messages AS inputs, tree_verdicts
WITH aged AS (
    SELECT *, max(sent_at) OVER () - sent_at AS age, age >= INTERVAL 7 DAY AS was_stored,
           age < INTERVAL 14 DAY AS is_rescored
    FROM inputs
)
SELECT run_id, partition_no, msg_offset, if(is_rescored, 'boosted', 'forest') AS model_name,
       if(is_rescored, boosted.prediction, forest.prediction) AS prediction,
       CASE WHEN is_rescored AND was_stored THEN forest.prediction END AS old_prediction,
       CASE WHEN NOT is_rescored THEN 'kept' WHEN was_stored THEN 'updated' ELSE 'inserted' END AS action
FROM aged
JOIN tree_verdicts AS forest ON forest.id = aged.id AND forest.model_name = 'forest'
JOIN tree_verdicts AS boosted ON boosted.id = aged.id AND boosted.model_name = 'boosted'
