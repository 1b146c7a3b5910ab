SELECT *, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
       [regexp_replace(c, '^"(.*)"$', '\1') FOR c IN regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1)] AS cells
FROM dataset_lines
