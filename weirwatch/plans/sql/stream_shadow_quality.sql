-- uses: forest_messages, network_verdicts
WITH both_verdicts AS (
    SELECT sent_at, label, f.prediction AS forest, n.prediction AS network, unnest([0, 15, 30, 45]) AS back
    FROM forest_messages AS f JOIN network_verdicts AS n USING (id)
)
SELECT time_bucket(INTERVAL 15 MINUTE, sent_at) - to_minutes(back) AS window_start, count(*) AS messages,
       count(*) FILTER (forest != network) AS disagreements, count(*) FILTER (label IN (0, 1)) AS labelled,
       avg((forest = label)::INT) FILTER (label IN (0, 1)) AS forest_accuracy,
       avg((network = label)::INT) FILTER (label IN (0, 1)) AS network_accuracy
FROM both_verdicts
GROUP BY ALL
