-- uses: samples
SELECT run_id, count(*) AS samples, avg(cpu) AS mean_cpu_percent, max(cpu) AS peak_cpu_percent,
       avg(system_cpu) AS mean_system_cpu, avg(rss_mb) AS mean_rss_mb, min(rss_mb) AS min_rss_mb,
       max(rss_mb) AS peak_rss_mb, avg(vms_mb) AS mean_vms_mb
FROM samples
GROUP BY run_id
