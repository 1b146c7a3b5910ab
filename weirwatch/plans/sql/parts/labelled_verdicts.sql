-- uses: readings AS inputs, verdicts
SELECT * FROM verdicts WHERE label IN (0, 1)
