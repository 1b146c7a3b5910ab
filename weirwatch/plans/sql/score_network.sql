-- uses: readings AS inputs, network_verdicts
SELECT reading_id, label, probability, prediction FROM inputs JOIN network_verdicts USING (id)
