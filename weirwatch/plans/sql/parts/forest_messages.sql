-- uses: messages AS inputs, tree_verdicts
SELECT *, if(prediction = 1, 'anomaly', 'normal') AS route
FROM inputs JOIN tree_verdicts USING (id)
WHERE model_name = 'forest'
