-- uses: readings, scaler
WITH scaled AS (
    SELECT reading_id, label,
           [((coalesce(x[k], 0) - s.means[k]) / (s.stds[k] + 1e-7))::FLOAT FOR k IN range(1, 17)] AS z
    FROM (SELECT *, (SELECT scaler FROM scaler) AS s FROM readings)
)
SELECT reading_id,
       z[1] AS treat_scenarioid,
       z[2] AS treat_level2,
       z[3] AS treat_level1,
       z[4] AS treat_currentvolume,
       z[5] AS dam_level,
       z[6] AS dam_currentvolume,
       z[7] AS treat_pumpflowlitermin,
       z[8] AS treat_pump3,
       z[9] AS treat_pump2,
       z[10] AS treat_pump1,
       z[11] AS treat_limitswitch1,
       z[12] AS dam_pump3,
       z[13] AS dam_pump2,
       z[14] AS dam_pump1,
       z[15] AS dam_limitswitch,
       z[16] AS dam_chlor_raw,
       label
FROM scaled
