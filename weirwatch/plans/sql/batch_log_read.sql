-- uses: log_lines
SELECT * FROM log_lines
