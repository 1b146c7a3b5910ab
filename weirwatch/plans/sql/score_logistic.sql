-- uses: readings AS inputs, logistic_verdicts
SELECT reading_id, label, margin, probability, prediction FROM inputs JOIN logistic_verdicts USING (id)
