WITH RECURSIVE walk AS (
    SELECT id, root.model_name, root.tree_no, 0::BIGINT AS node_no
    FROM (SELECT id, unnest((SELECT list(n) FROM tree_nodes AS n WHERE node_no = 0)) AS root FROM inputs)
    UNION ALL
    SELECT id, model_name, tree_no, CASE WHEN x[feature_pos] <= threshold THEN left_no ELSE right_no END
    FROM walk JOIN tree_nodes USING (model_name, tree_no, node_no) JOIN inputs USING (id)
    WHERE leaf_value IS NULL
)
SELECT id, model_name, tree_no,
       CASE model_name WHEN 'forest' THEN leaf_value ELSE tree_weight * leaf_value END AS vote
FROM walk LEFT JOIN tree_nodes USING (model_name, tree_no, node_no)
WHERE leaf_value IS NOT NULL OR walk.node_no IS NULL
