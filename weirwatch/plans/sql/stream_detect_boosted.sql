-- uses: messages AS inputs, tree_verdicts
SELECT * EXCLUDE (id, sent_at, payload, malformed, x, model_name),
       if(prediction = 1, 'anomaly', 'normal') AS route
FROM inputs JOIN tree_verdicts USING (id)
WHERE model_name = 'boosted'
