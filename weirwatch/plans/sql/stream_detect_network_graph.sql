-- uses: messages AS inputs, network_verdicts
-- The exported graph must give the verdicts of the layer weights that it was made from.
SELECT * EXCLUDE (id, sent_at, payload, malformed, x, model_name, probability),
       if(prediction = 1, 'anomaly', 'normal') AS route
FROM inputs JOIN network_verdicts USING (id)
