-- uses: scaler
WITH RECURSIVE scaled AS (
    SELECT id, [((coalesce(x[k], 0) - s.means[k]) / (s.stds[k] + 1e-7))::FLOAT::DOUBLE FOR k IN range(1, 17)] AS z
    FROM (SELECT id, x, (SELECT scaler FROM scaler) AS s FROM inputs)
), flow AS (
    SELECT id, 0::BIGINT AS done, z AS a FROM scaled WHERE list_bool_and([isfinite(v) FOR v IN z])
    UNION ALL
    SELECT id, layer_no, list(CASE
        WHEN layer_no < 4 THEN coalesce(beta, 0) + coalesce(gamma, 1)
            * (greatest(s, 0) - coalesce(moving_mean, 0)) / coalesce(sqrt(moving_var::DOUBLE + 0.001), 1)
        ELSE 1 / (1 + exp(-s)) END ORDER BY unit_no)
    FROM (
        SELECT *, bias + list_dot_product(weights::DOUBLE[], a) AS s
        FROM flow JOIN network_units ON layer_no = done + 1
    )
    GROUP BY id, layer_no
)
SELECT id, 'network' AS model_name, a[1] AS probability,
       coalesce(probability >= 0.5, false)::DOUBLE AS prediction
FROM scaled LEFT JOIN (SELECT * FROM flow WHERE done = 4) USING (id)
