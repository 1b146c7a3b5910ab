-- uses: readings
SELECT reading_id, [coalesce(v, 'NaN'::DOUBLE) FOR v IN x] AS features,
       len([v FOR v IN x IF v IS NULL OR isnan(v)])::INT AS nan_count, label
FROM readings
