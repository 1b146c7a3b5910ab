-- uses: messages AS inputs, network_verdicts
SELECT * EXCLUDE (id, sent_at, payload, malformed, x, model_name, probability),
       if(prediction = 1, 'anomaly', 'normal') AS route
FROM inputs JOIN network_verdicts USING (id)
