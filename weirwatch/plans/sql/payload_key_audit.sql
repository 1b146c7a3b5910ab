-- uses: fields, members
SELECT key AS json_key,
       CASE WHEN type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'number'
            WHEN type = 'VARCHAR' THEN 'string' ELSE lower(type) END AS kind,
       position IS NOT NULL AS declared, count(*) AS messages, count(DISTINCT run_id) AS runs,
       min(sent_at) AS first_sent_at
FROM members JOIN payloads USING (id) LEFT JOIN fields ON key = fields.declared
GROUP BY ALL
