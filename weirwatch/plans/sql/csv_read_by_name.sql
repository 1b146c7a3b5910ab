-- uses: csv_records
SELECT file_id, line_no,
       numbers[list_position(names, 'Treat_ScenarioID')] AS treat_scenarioid,
       numbers[list_position(names, 'Treat_Level2')] AS treat_level2,
       numbers[list_position(names, 'Treat_Level1')] AS treat_level1,
       numbers[list_position(names, 'Treat_CurrentVolume')] AS treat_currentvolume,
       numbers[list_position(names, 'Dam_Level')] AS dam_level,
       numbers[list_position(names, 'Dam_CurrentVolume')] AS dam_currentvolume,
       numbers[list_position(names, 'Treat_PumpFlowLiterMin')] AS treat_pumpflowlitermin,
       numbers[list_position(names, 'Treat_Pump3')] AS treat_pump3,
       numbers[list_position(names, 'Treat_Pump2')] AS treat_pump2,
       numbers[list_position(names, 'Treat_Pump1')] AS treat_pump1,
       numbers[list_position(names, 'Treat_LimitSwitch1')] AS treat_limitswitch1,
       numbers[list_position(names, 'Dam_Pump3')] AS dam_pump3,
       numbers[list_position(names, 'Dam_Pump2')] AS dam_pump2,
       numbers[list_position(names, 'Dam_Pump1')] AS dam_pump1,
       numbers[list_position(names, 'Dam_LimitSwitch')] AS dam_limitswitch,
       numbers[list_position(names, 'Dam_Chlor_Raw')] AS dam_chlor_raw,
       numbers[list_position(names, 'label')] AS label
FROM csv_records
