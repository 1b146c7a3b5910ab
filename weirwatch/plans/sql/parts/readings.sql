SELECT *, reading_id AS id,
       [treat_scenarioid, treat_level2, treat_level1, treat_currentvolume, dam_level,
        dam_currentvolume, treat_pumpflowlitermin, treat_pump3, treat_pump2, treat_pump1,
        treat_limitswitch1, dam_pump3, dam_pump2, dam_pump1, dam_limitswitch, dam_chlor_raw] AS x
FROM sensor_readings
