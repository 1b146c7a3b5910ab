-- uses: fields, messages
WITH found AS (
    SELECT position, CASE WHEN isfinite(x[position]) THEN x[position] END AS finite
    FROM (SELECT x, unnest(range(1, 17)) AS position FROM messages)
)
SELECT field AS feature, count(finite) AS n, count(*) - count(finite) AS missing, avg(finite) AS mean,
       stddev_pop(finite) AS std
FROM found JOIN fields USING (position)
GROUP BY ALL
