-- uses: fields, readings, messages, scaler
WITH scores AS (
    SELECT day, position, (x[position] - s.means[position]) / (s.stds[position] + 1e-7) AS z
    FROM (
        SELECT *, unnest(range(1, 17)) AS position, (SELECT scaler FROM scaler) AS s
        FROM (
            SELECT sent_at::DATE AS day, x FROM messages WHERE NOT malformed
            UNION ALL SELECT NULL, x FROM readings
        )
    )
), counts AS (
    SELECT day, position, count(*) AS total,
           histogram(CASE WHEN isfinite(z) THEN greatest(least(floor(z), 2), -3)::INT ELSE 3 END) AS bins
    FROM scores
    GROUP BY ALL
), shares AS (
    SELECT *, [(coalesce(bins[k::INT], 0) + 1) / (total + 7) FOR k IN range(-3, 4)] AS share FROM counts
)
SELECT p.day, field AS feature, p.total AS messages,
       list_sum([(p.share[k] - q.share[k]) * ln(p.share[k] / q.share[k]) FOR k IN range(1, 8)]) AS psi
FROM shares AS p JOIN shares AS q USING (position) JOIN fields USING (position)
WHERE p.day IS NOT NULL AND q.day IS NULL
