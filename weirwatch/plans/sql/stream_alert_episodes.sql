-- uses: forest_messages
WITH alerts AS (
    SELECT *, sent_at - lag(sent_at) OVER (PARTITION BY run_id ORDER BY sent_at) > INTERVAL 5 SECOND AS is_new
    FROM forest_messages
    WHERE prediction = 1
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY run_id ORDER BY sent_at) AS episode FROM alerts
)
SELECT run_id, min(sent_at) AS first_alert_at, max(sent_at) AS last_alert_at, count(*) AS alerts,
       count(*) FILTER (label = 1) AS confirmed, max(probability) AS peak_probability
FROM numbered
GROUP BY run_id, episode
