-- uses: labelled_verdicts
WITH classes AS (
    SELECT model_name, class, count(*) FILTER (label = class) AS support,
           count(*) FILTER (label = class AND prediction = class) AS hits,
           coalesce(hits / nullif(count(*) FILTER (prediction = class), 0), 0) AS p, hits / support AS r
    FROM (SELECT *, unnest([0, 1]) AS class FROM labelled_verdicts)
    GROUP BY model_name, class
    HAVING support > 0
)
SELECT model_name, sum(support)::BIGINT AS readings, sum(hits) / readings AS accuracy,
       sum(p * support) / readings AS weighted_precision, sum(r * support) / readings AS weighted_recall,
       sum(if(p + r = 0, 0, 2 * p * r / (p + r)) * support) / readings AS f1
FROM classes
GROUP BY model_name
