-- uses: forest_messages
SELECT run_id,
       count(*) FILTER (label = 1 AND prediction = 1) AS true_alarms,
       count(*) FILTER (label = 1 AND prediction = 0) AS missed,
       count(*) FILTER (label = 0 AND prediction = 1) AS false_alarms,
       count(*) FILTER (label = 0 AND prediction = 0) AS true_normals,
       count(*) - count(*) FILTER (label IN (0, 1)) AS unlabelled,
       avg((prediction = label)::INT) FILTER (label IN (0, 1)) AS accuracy
FROM forest_messages
GROUP BY ALL
