SELECT model_name, key_value, count(*) AS n_records
FROM (
    SELECT 'stg_players' AS model_name, player_id AS key_value FROM raw_players
    UNION ALL SELECT 'stg_teams', team_id FROM raw_teams
    UNION ALL SELECT 'dim_roster', player_id FROM {dim_roster}
    UNION ALL SELECT 'fct_player_salaries', player_salary_id FROM {fct_player_salaries}
    UNION ALL SELECT 'player_performance_analysis', player_season_id FROM {player_performance_analysis}
)
WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
