-- uses: csv_records
SELECT file_id, line_no,
       numbers[1] AS treat_scenarioid,
       numbers[2] AS treat_level2,
       numbers[3] AS treat_level1,
       numbers[4] AS treat_currentvolume,
       numbers[5] AS dam_level,
       numbers[6] AS dam_currentvolume,
       numbers[7] AS treat_pumpflowlitermin,
       numbers[8] AS treat_pump3,
       numbers[9] AS treat_pump2,
       numbers[10] AS treat_pump1,
       numbers[11] AS treat_limitswitch1,
       numbers[12] AS dam_pump3,
       numbers[13] AS dam_pump2,
       numbers[14] AS dam_pump1,
       numbers[15] AS dam_limitswitch,
       numbers[16] AS dam_chlor_raw,
       numbers[17] AS label
FROM csv_records
