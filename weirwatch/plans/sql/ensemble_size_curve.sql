-- uses: readings AS inputs, leaves
WITH alarms AS (
    SELECT model_name, label, tree_no::INT + 1 AS trees,
           if(model_name = 'forest', avg(vote) OVER so_far > 0.5, sum(vote) OVER so_far > 0) AS alarm
    FROM leaves JOIN inputs USING (id)
    WHERE label IN (0, 1)
    WINDOW so_far AS (PARTITION BY id, model_name ORDER BY tree_no)
)
SELECT model_name, trees, count(*) FILTER (coalesce(alarm, false) != (label = 1)) AS errors,
       1 - errors / count(*) AS accuracy
FROM alarms
GROUP BY model_name, trees
