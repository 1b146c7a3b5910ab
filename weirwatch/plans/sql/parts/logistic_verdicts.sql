-- uses: fields
WITH sums AS (
    SELECT id, count(x[position]) AS present,
           sum(weight * x[position]) + (SELECT weight FROM linear_weights WHERE term = 'intercept') AS total
    FROM (SELECT id, x, unnest(range(1, 17)) AS position FROM inputs)
    JOIN fields USING (position)
    JOIN linear_weights ON term = declared
    GROUP BY id
)
SELECT id, 'logistic' AS model_name,
       CASE WHEN present = 16 AND NOT isnan(total) THEN total END AS margin,
       1 / (1 + exp(-margin)) AS probability, coalesce(margin > 0, false)::DOUBLE AS prediction
FROM sums
