-- uses: readings
SELECT row_number() OVER () AS id, reading_id, label, position,
       [if(k = position, NULL, x[k]) FOR k IN range(1, 17)] AS x
FROM (SELECT *, unnest(range(17)) AS position FROM readings WHERE label IN (0, 1))
