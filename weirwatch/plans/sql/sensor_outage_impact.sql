-- uses: outages AS inputs, verdicts
SELECT model_name, field AS feature,
       count(*) FILTER (blind.prediction > whole.prediction) AS new_alarms,
       count(*) FILTER (blind.prediction < whole.prediction) AS lost_alarms,
       avg((whole.prediction = label)::INT) AS accuracy_before,
       avg((blind.prediction = label)::INT) AS accuracy_after
FROM verdicts AS whole
JOIN verdicts AS blind USING (model_name, reading_id, label)
JOIN fields ON fields.position = blind.position
WHERE whole.position = 0
GROUP BY ALL
