-- uses: samples
WITH points AS (
    SELECT *, (epoch_us(sampled_at) - min(epoch_us(sampled_at)) OVER (PARTITION BY run_id)) / 6e7 AS elapsed
    FROM samples
    WHERE rss_bytes IS NOT NULL
)
SELECT run_id, count(*) AS samples, max(elapsed) AS minutes,
       CASE WHEN minutes > 0 THEN regr_slope(rss_mb, elapsed) END AS growth_mb_per_min
FROM points
GROUP BY run_id
