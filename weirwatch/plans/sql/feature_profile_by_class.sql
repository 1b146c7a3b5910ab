-- uses: reading_values
SELECT CASE label WHEN 0 THEN 'normal' WHEN 1 THEN 'attack' ELSE 'unlabelled' END AS class_name,
       field AS feature, count(*) - count(value) AS nulls, count(value) - count(finite) AS non_finite,
       count(finite) AS n, min(finite) AS min_value, max(finite) AS max_value, avg(finite) AS mean,
       stddev_pop(finite) AS std
FROM reading_values
WHERE position <= 16
GROUP BY ALL
