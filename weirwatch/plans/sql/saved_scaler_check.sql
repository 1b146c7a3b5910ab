-- uses: reading_values, scaler
WITH observed AS (
    SELECT field, position, avg(finite) AS m, stddev_pop(finite) AS d, (SELECT scaler FROM scaler) AS s
    FROM fields LEFT JOIN reading_values USING (position, field)
    WHERE position <= 16
    GROUP BY field, position
), compared AS (
    SELECT *, [(abs(m - s.means[k]) + abs(d - s.stds[k])) / (s.stds[k] + 1e-7) FOR k IN range(1, 17)] AS misfits
    FROM observed
)
SELECT field AS feature, position, s.means[position] AS saved_mean, s.stds[position] AS saved_std,
       m AS data_mean, d AS data_std,
       CASE WHEN m IS NOT NULL THEN list_position(misfits, list_min(misfits)) END AS best_position
FROM compared
