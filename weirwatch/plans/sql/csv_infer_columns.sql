-- uses: csv_records
WITH columns AS (
    SELECT file_id, generate_subscripts(cells, 1) AS position, unnest(cells) AS column_name
    FROM csv_lines WHERE is_header
), found AS (
    SELECT file_id, position, trim(coalesce(cells[position], ''), ' ') AS cell,
           cell IN ('', 'NaN') AS missing, numbers[position] AS number
    FROM (SELECT *, generate_subscripts(names, 1) AS position FROM csv_records)
)
SELECT file_id, position::INT AS position, column_name, column_name != 'label' AS is_feature,
       CASE WHEN bool_or(NOT missing AND number IS NULL) THEN 'string'
            WHEN coalesce(bool_and(missing), true) THEN 'empty'
            WHEN bool_and(missing OR regexp_full_match(cell, '[+-]?\d{1,18}')) THEN 'bigint'
            ELSE 'double' END AS inferred_type,
       count(*) FILTER (missing) AS missing_cells,
       count(*) FILTER (NOT missing AND number IS NULL) AS text_cells
FROM columns LEFT JOIN found USING (file_id, position)
GROUP BY file_id, position, column_name
