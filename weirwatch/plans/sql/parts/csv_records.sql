-- uses: csv_lines
SELECT r.file_id, r.line_no, r.cells, h.cells AS names, [
    CASE WHEN regexp_full_match(c, ' *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Inf) *')
        THEN try_cast(c AS DOUBLE) END
    FOR c IN r.cells
] AS numbers
FROM csv_lines AS r JOIN csv_lines AS h ON h.file_id = r.file_id AND h.is_header
WHERE NOT r.is_header AND trim(r.line, ' ') != ''
