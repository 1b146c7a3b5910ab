-- uses: readings AS inputs, tree_verdicts
SELECT * FROM inputs JOIN tree_verdicts USING (id) WHERE model_name = 'forest' AND label IN (0, 1)
