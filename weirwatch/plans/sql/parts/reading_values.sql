-- uses: fields, readings
SELECT reading_id, label, position, field, list_append(x, label)[position] AS value,
       CASE WHEN isfinite(value) THEN value END AS finite
FROM (SELECT *, unnest(range(1, 18)) AS position FROM readings)
JOIN fields USING (position)
