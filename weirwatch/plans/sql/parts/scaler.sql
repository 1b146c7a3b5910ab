SELECT any_value(numbers) FILTER (file_name = 'scaler_mean.txt') AS means,
       any_value(numbers) FILTER (file_name = 'scaler_std.txt') AS stds
FROM (
    SELECT file_name, regexp_extract_all(decode(content), '\S+')::DOUBLE[] AS numbers
    FROM network_files
    WHERE file_name LIKE 'scaler%'
)
