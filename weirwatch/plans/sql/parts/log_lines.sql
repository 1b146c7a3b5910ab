WITH checked AS (
    SELECT *, regexp_full_match(line, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?'
               || '(,\d{1,18}){5}(,\d+\.\d+){2}') AND try_cast(line[:10] AS DATE) IS NOT NULL AS valid,
           CASE WHEN valid THEN string_split(line, ',') END AS c
    FROM batch_log_lines
    WHERE trim(line, ' ') != '' AND NOT starts_with(line, 'timestamp,')
)
SELECT run_id, line_no, valid, if(length(c[1]) = 16, c[1] || ':00', c[1][:26])::TIMESTAMP AS logged_at,
       c[2]::BIGINT AS batch_id, c[3]::BIGINT AS total_rows, c[4]::BIGINT AS normal_rows,
       c[5]::BIGINT AS anomaly_rows, c[6]::BIGINT AS latency_ms,
       c[7]::DOUBLE AS input_rows_per_s, c[8]::DOUBLE AS processed_rows_per_s
FROM checked
