-- uses: forest_readings
SELECT treat_scenarioid AS scenario,
       row_number() OVER (PARTITION BY scenario ORDER BY abs(label - probability) DESC, reading_id)::INT AS place,
       reading_id, label, probability
FROM forest_readings
WHERE isfinite(treat_scenarioid) AND prediction != label
QUALIFY place <= 10
