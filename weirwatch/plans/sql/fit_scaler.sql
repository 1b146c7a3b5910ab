-- uses: reading_values
SELECT field AS feature, position, count(finite) AS n, avg(finite) AS mean, stddev_pop(finite) AS std,
       if(min(finite) = max(finite), 1, std) AS scale
FROM fields LEFT JOIN reading_values USING (position, field)
WHERE position <= 16
GROUP BY field, position
