SELECT CASE label WHEN 0 THEN 'normal' WHEN 1 THEN 'attack' ELSE 'unlabelled' END AS class_name,
       count(*) AS readings, count(*) / (SELECT count(*) FROM sensor_readings) AS share
FROM sensor_readings
GROUP BY class_name
