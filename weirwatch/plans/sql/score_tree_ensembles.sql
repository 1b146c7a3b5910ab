-- uses: readings AS inputs, tree_verdicts
SELECT id AS reading_id, model_name, probability, prediction FROM tree_verdicts
