-- uses: fields, csv_records
WITH bound AS (
    SELECT *, list_position(names, declared) AS place, numbers[place] AS value
    FROM (SELECT *, unnest(range(1, 18)) AS position FROM csv_records) JOIN fields USING (position)
), judged AS (
    SELECT file_id, line_no,
           arg_min(field, position) FILTER (position <= 16 AND NOT coalesce(isfinite(value), false)) AS first_bad,
           CASE WHEN count(place) < 17 THEN 'bad_header'
                WHEN bool_or(len(cells) != len(names)) THEN 'wrong_width'
                WHEN count(*) FILTER (position = 17 AND value IN (0, 1)) = 0 THEN 'bad_label'
                WHEN first_bad IS NOT NULL THEN 'bad_feature'
                ELSE 'accepted' END AS verdict
    FROM bound
    GROUP BY file_id, line_no
)
SELECT file_id, line_no, verdict, CASE WHEN verdict = 'bad_feature' THEN first_bad END AS bad_field
FROM judged
