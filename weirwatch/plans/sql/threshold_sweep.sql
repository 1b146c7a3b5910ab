-- uses: labelled_verdicts
WITH alarms AS (
    SELECT *, coalesce(probability >= threshold_pct / 100, false) AS alarm
    FROM (SELECT model_name, label, probability, unnest(range(5, 100, 5))::INT AS threshold_pct FROM labelled_verdicts)
)
SELECT model_name, threshold_pct, count(*) FILTER (alarm AND label = 1) AS true_alarms,
       count(*) FILTER (alarm AND label = 0) AS false_alarms,
       count(*) FILTER (NOT alarm AND label = 1) AS missed,
       avg(label) FILTER (alarm) AS alarm_precision, avg(alarm::INT) FILTER (label = 1) AS recall
FROM alarms
GROUP BY ALL
