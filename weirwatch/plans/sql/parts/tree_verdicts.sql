-- uses: leaves
SELECT id, model_name,
       CASE model_name WHEN 'forest' THEN sum(vote) / count(vote)
           ELSE 1 / (1 + exp(-2 * sum(vote))) END AS probability,
       (CASE model_name WHEN 'forest' THEN probability > 0.5 ELSE sum(vote) > 0 END)::DOUBLE AS prediction
FROM leaves
GROUP BY id, model_name
