-- uses: messages AS inputs, logistic_verdicts
SELECT * EXCLUDE (id, sent_at, payload, malformed, x, model_name, margin),
       if(prediction = 1, 'anomaly', 'normal') AS route
FROM inputs JOIN logistic_verdicts USING (id)
