SELECT run_id, count(*) AS partitions, sum(held)::BIGINT AS messages,
       max(held) AS fullest_partition, max(held) / avg(held) AS imbalance, cores,
       CASE WHEN cores > 0 THEN greatest(cores - count(*), 0) END AS idle_cores
FROM (SELECT run_id, count(*) AS held FROM sensor_messages GROUP BY run_id, partition_no)
LEFT JOIN load_runs USING (run_id)
GROUP BY run_id, cores
