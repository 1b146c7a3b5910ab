SELECT position::INT AS position, declared, lower(declared) AS field
FROM unnest([
    'Treat_ScenarioID', 'Treat_Level2', 'Treat_Level1', 'Treat_CurrentVolume', 'Dam_Level',
    'Dam_CurrentVolume', 'Treat_PumpFlowLiterMin', 'Treat_Pump3', 'Treat_Pump2', 'Treat_Pump1',
    'Treat_LimitSwitch1', 'Dam_Pump3', 'Dam_Pump2', 'Dam_Pump1', 'Dam_LimitSwitch',
    'Dam_Chlor_Raw', 'label'
]) WITH ORDINALITY AS names(declared, position)
