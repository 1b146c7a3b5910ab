-- uses: logistic_verdicts, tree_verdicts, network_verdicts
SELECT *
FROM inputs
JOIN (
    SELECT * EXCLUDE (margin) FROM logistic_verdicts
    UNION ALL SELECT * FROM tree_verdicts
    UNION ALL SELECT * FROM network_verdicts
) USING (id)
