-- uses: messages
SELECT * EXCLUDE (id, payload, x) FROM messages
