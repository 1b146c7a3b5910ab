-- uses: readings AS inputs, verdicts
SELECT a.model_name AS model_a, b.model_name AS model_b,
       count(*) FILTER (a.prediction + b.prediction = 0) AS both_normal,
       count(*) FILTER (a.prediction + b.prediction = 2) AS both_anomaly,
       count(*) FILTER (a.prediction > b.prediction) AS only_a,
       count(*) FILTER (a.prediction < b.prediction) AS only_b,
       count(*) FILTER (a.prediction = a.label AND b.prediction != a.label) AS a_right,
       count(*) FILTER (a.prediction != a.label AND b.prediction = a.label) AS b_right
FROM verdicts AS a JOIN verdicts AS b ON a.id = b.id AND a.model_name < b.model_name
GROUP BY ALL
