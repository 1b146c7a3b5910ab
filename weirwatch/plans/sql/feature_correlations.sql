-- uses: reading_values
SELECT a.field AS field_a, b.field AS field_b, count(a.finite + b.finite) AS n,
       nullif(corr(a.finite, b.finite), 'NaN') AS correlation
FROM reading_values AS a
JOIN reading_values AS b ON a.reading_id = b.reading_id AND a.position < b.position
WHERE a.label IN (0, 1)
GROUP BY ALL
