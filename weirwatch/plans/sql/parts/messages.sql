-- uses: members
WITH numbers AS (
    SELECT id, map(list(key), list(trim(value, '"')::DOUBLE)) AS number
    FROM members
    WHERE type IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR value IN ('"NaN"', '"Infinity"', '"-Infinity"')
    GROUP BY id
)
SELECT id, run_id, partition_no, msg_offset, sent_at, payload,
       number['Treat_ScenarioID'] AS treat_scenarioid,
       number['Treat_Level2'] AS treat_level2,
       number['Treat_Level1'] AS treat_level1,
       number['Treat_CurrentVolume'] AS treat_currentvolume,
       number['Dam_Level'] AS dam_level,
       number['Dam_CurrentVolume'] AS dam_currentvolume,
       number['Treat_PumpFlowLiterMin'] AS treat_pumpflowlitermin,
       number['Treat_Pump3'] AS treat_pump3,
       number['Treat_Pump2'] AS treat_pump2,
       number['Treat_Pump1'] AS treat_pump1,
       number['Treat_LimitSwitch1'] AS treat_limitswitch1,
       number['Dam_Pump3'] AS dam_pump3,
       number['Dam_Pump2'] AS dam_pump2,
       number['Dam_Pump1'] AS dam_pump1,
       number['Dam_LimitSwitch'] AS dam_limitswitch,
       number['Dam_Chlor_Raw'] AS dam_chlor_raw,
       number['label'] AS label,
       object IS NULL AS malformed,
       [treat_scenarioid, treat_level2, treat_level1, treat_currentvolume, dam_level,
        dam_currentvolume, treat_pumpflowlitermin, treat_pump3, treat_pump2, treat_pump1,
        treat_limitswitch1, dam_pump3, dam_pump2, dam_pump1, dam_limitswitch, dam_chlor_raw] AS x
FROM payloads LEFT JOIN numbers USING (id)
