-- uses: csv_records, fields
WITH paired AS (
    SELECT file_id, line_no, place, numbers[place] AS by_position,
           numbers[list_position(names, declared)] AS by_name
    FROM (SELECT *, unnest(range(1, 18)) AS place FROM csv_records)
    JOIN fields ON fields.position = place
), judged AS (
    SELECT file_id, bool_or(by_position IS DISTINCT FROM by_name) AS is_misread,
           bool_and(if(place = 17, by_position IN (0, 1), isfinite(by_position)) IS TRUE) AS is_usable
    FROM paired
    GROUP BY file_id, line_no
)
SELECT file_id, count(*) AS records, count(*) FILTER (is_misread) AS misread,
       count(*) FILTER (is_misread AND is_usable) AS misread_usable
FROM judged
GROUP BY file_id
