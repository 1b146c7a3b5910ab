-- uses: standing
SELECT * EXCLUDE (rate), total_rows / 5 AS input_rows_per_s,
       if(latency_ms > 0,
          sign(total_rows) * ((200000 * abs(total_rows::HUGEINT) + latency_ms) // (2 * latency_ms::HUGEINT)) / 100,
          0) AS processed_rows_per_s
FROM standing
