-- uses: forest_messages
SELECT * EXCLUDE (id, sent_at, payload, malformed, x, model_name) FROM forest_messages
