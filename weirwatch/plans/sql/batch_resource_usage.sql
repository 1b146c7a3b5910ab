-- uses: standing, samples
SELECT b.run_id, batch_id, count(sampled_at) AS samples, avg(cpu) AS mean_cpu_percent,
       max(rss_mb) AS peak_rss_mb
FROM standing AS b
LEFT JOIN samples AS s ON s.run_id = b.run_id
    AND epoch_us(sampled_at) > epoch_us(logged_at) - latency_ms::HUGEINT * 1000
    AND sampled_at < logged_at + INTERVAL 1 SECOND
GROUP BY ALL
