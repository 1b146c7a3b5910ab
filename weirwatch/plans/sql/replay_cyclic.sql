WITH numbered AS (
    SELECT reading_id, row_number() OVER (ORDER BY reading_id) - 1 AS number FROM sensor_readings
), sent AS (
    SELECT n, unnest(range(n * 5 // 2)) AS seq FROM (SELECT count(*) AS n FROM sensor_readings)
)
SELECT unnest([1, 2]) AS producer_no, seq, reading_id, (seq // n)::INT AS cycle_no, seq * 200 AS due_us
FROM sent JOIN numbered ON number = seq % n
