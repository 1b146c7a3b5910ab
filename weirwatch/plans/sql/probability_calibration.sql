-- uses: labelled_verdicts
SELECT model_name, least(floor(10 * probability), 9)::INT AS bin_no, count(*) AS readings,
       avg(probability) AS mean_probability, avg(label) AS attack_share
FROM labelled_verdicts
WHERE probability IS NOT NULL
GROUP BY ALL
