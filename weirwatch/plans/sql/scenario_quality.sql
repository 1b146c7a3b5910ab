-- uses: forest_readings
SELECT treat_scenarioid AS scenario,
       count(*) FILTER (label = 1 AND prediction = 1) AS true_alarms,
       count(*) FILTER (label = 1 AND prediction = 0) AS missed,
       count(*) FILTER (label = 0 AND prediction = 1) AS false_alarms,
       count(*) FILTER (label = 0 AND prediction = 0) AS true_normals,
       avg(prediction) FILTER (label = 1) AS recall, avg(prediction) FILTER (label = 0) AS false_alarm_rate
FROM forest_readings
WHERE isfinite(treat_scenarioid)
GROUP BY ALL
