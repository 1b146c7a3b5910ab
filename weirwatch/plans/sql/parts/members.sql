-- uses: payloads
SELECT p.id, member.key, arg_max(member.type, member.id) AS type,
       arg_max(member.value::VARCHAR, member.id) AS value
FROM payloads AS p, json_each(p.object) AS member
GROUP BY ALL
