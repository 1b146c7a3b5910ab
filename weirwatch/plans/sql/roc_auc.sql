-- uses: labelled_verdicts
WITH ranked AS (
    SELECT *, (rank() OVER upwards + count(*) OVER upwards) / 2 AS mid_rank
    FROM (SELECT model_name, label, round(probability::DECIMAL(18, 15), 6) AS level FROM labelled_verdicts)
    WINDOW upwards AS (PARTITION BY model_name ORDER BY level NULLS LAST)
)
SELECT model_name, count(level) FILTER (label = 1) AS attacks, count(level) FILTER (label = 0) AS normals,
       count(*) - count(level) AS unscored,
       (sum(mid_rank) FILTER (label = 1 AND level IS NOT NULL) - attacks * (attacks + 1) / 2)
           / nullif(attacks * normals, 0) AS auc
FROM ranked
GROUP BY model_name
