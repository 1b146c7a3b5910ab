-- uses: standing
SELECT * REPLACE (lower(trim(model_name, ' ')) AS model_name)
FROM standing JOIN load_runs USING (run_id)
WHERE total_rows > 0
