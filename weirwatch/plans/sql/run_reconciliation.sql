-- uses: standing
WITH sent AS (
    SELECT run_id, sum(messages)::BIGINT AS messages, sum(highest + 1)::BIGINT AS produced
    FROM (SELECT run_id, partition_no, count(*) AS messages, max(msg_offset) AS highest FROM sensor_messages GROUP BY ALL)
    GROUP BY run_id
), logged AS (
    SELECT run_id, sum(total_rows)::BIGINT AS processed FROM standing GROUP BY run_id
)
SELECT run_id, started_at IS NOT NULL AS listed, coalesce(messages, 0) AS held, produced, processed,
       produced - processed AS unaccounted
FROM sent FULL JOIN logged USING (run_id) FULL JOIN load_runs USING (run_id)
