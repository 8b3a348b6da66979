SELECT 'stg_players' AS model_name, count(*) AS row_count FROM {stg_players}
UNION ALL SELECT 'stg_teams', count(*) FROM {stg_teams}
UNION ALL SELECT 'stg_salaries', count(*) FROM {stg_salaries}
UNION ALL SELECT 'stg_game_stats', count(*) FROM {stg_game_stats}
UNION ALL SELECT 'int_pitcher_performance_trends', count(*) FROM {int_pitcher_performance_trends}
UNION ALL SELECT 'int_player_value_analysis', count(*) FROM {int_player_value_analysis}
UNION ALL SELECT 'dim_roster', count(*) FROM {dim_roster}
UNION ALL SELECT 'fct_player_salaries', count(*) FROM {fct_player_salaries}
UNION ALL SELECT 'player_performance_analysis', count(*) FROM {player_performance_analysis}
UNION ALL SELECT 'pitcher_salary_analysis', count(*) FROM {pitcher_salary_analysis}
UNION ALL SELECT 'time_spine_daily', count(*) FROM {default_spine}
