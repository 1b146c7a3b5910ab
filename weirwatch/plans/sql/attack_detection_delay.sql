-- uses: forest_readings
WITH stretches AS (
    SELECT *, sum(1 - label) OVER (ORDER BY reading_id) AS stretch FROM forest_readings
)
SELECT min(reading_id) AS first_reading_id, max(reading_id) AS last_reading_id, count(*) AS readings,
       count(*) FILTER (prediction = 1) AS flagged,
       list_position(list(prediction ORDER BY reading_id), 1)::BIGINT - 1 AS delay_readings
FROM stretches
WHERE label = 1
GROUP BY stretch
