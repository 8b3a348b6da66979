SELECT model_name, column_name, bad_value, count(*) AS n_records
FROM (
    SELECT 'stg_players' AS model_name, 'position' AS column_name, position AS bad_value FROM raw_players
    WHERE position NOT IN (SELECT position FROM {position_codes})
    UNION ALL
    SELECT 'stg_players', 'position_abbreviation', position_abbreviation FROM {stg_players}
    WHERE position_abbreviation NOT IN (SELECT code FROM {position_codes})
    UNION ALL
    SELECT 'stg_teams', 'league', league FROM raw_teams WHERE league NOT IN ('National', 'American')
)
GROUP BY ALL
