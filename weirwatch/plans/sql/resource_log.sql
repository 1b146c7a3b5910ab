-- uses: samples
SELECT run_id, sampled_at, process_cpu_percent, system_cpu AS system_relative_cpu,
       rss_mb AS ram_rss_mb, vms_mb AS ram_vms_mb
FROM samples
