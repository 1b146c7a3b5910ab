SELECT *, if(latency_ms > 0, total_rows * 1000.0::DOUBLE / latency_ms, 0) AS rate
FROM batch_logs
WHERE COLUMNS('_rows|latency_ms') IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY run_id, batch_id
    ORDER BY logged_at DESC, latency_ms DESC, total_rows DESC, normal_rows DESC, anomaly_rows DESC
) = 1
