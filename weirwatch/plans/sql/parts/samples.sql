SELECT *, CASE WHEN isfinite(process_cpu_percent) THEN process_cpu_percent END AS cpu,
       CASE WHEN cores > 0 THEN cpu / cores END AS system_cpu,
       rss_bytes / 1048576 AS rss_mb, vms_bytes / 1048576 AS vms_mb
FROM (SELECT DISTINCT * FROM resource_samples) LEFT JOIN load_runs USING (run_id)
