-- uses: labelled_verdicts, run_batches, samples
SELECT name AS model_name,
       (SELECT avg((prediction = label)::INT) FROM labelled_verdicts AS v WHERE v.model_name = name) AS accuracy,
       (SELECT count(*) FROM load_runs AS r WHERE lower(trim(r.model_name, ' ')) = name) AS runs,
       (SELECT avg(rate) FROM run_batches AS b WHERE b.model_name = name) AS mean_rows_per_s,
       (SELECT avg(latency_ms) FROM run_batches AS b WHERE b.model_name = name) AS mean_latency_ms,
       (SELECT avg(system_cpu) FROM samples AS s WHERE lower(trim(s.model_name, ' ')) = name) AS mean_cpu_percent,
       (SELECT avg(rss_mb) FROM samples AS s WHERE lower(trim(s.model_name, ' ')) = name) AS mean_rss_mb
FROM unnest(['logistic', 'forest', 'boosted', 'network']) AS models(name)
