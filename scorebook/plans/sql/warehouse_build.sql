WITH sizes(model_name, schema_name, row_count, player_count) AS (
    SELECT 'stg_players', 'staging', count(*), count(DISTINCT player_id)
    FROM {stg_players}
    UNION ALL SELECT 'stg_teams', 'staging', count(*), NULL
    FROM {stg_teams}
    UNION ALL SELECT 'stg_salaries', 'staging', count(*), count(DISTINCT player_id)
    FROM {stg_salaries}
    UNION ALL SELECT 'stg_game_stats', 'staging', count(*), count(DISTINCT player_id)
    FROM {stg_game_stats}
    UNION ALL SELECT 'int_pitcher_performance_trends', 'intermediate', count(*), count(DISTINCT player_id)
    FROM {int_pitcher_performance_trends}
    UNION ALL SELECT 'int_player_value_analysis', 'intermediate', count(*), count(DISTINCT player_id)
    FROM {int_player_value_analysis}
    UNION ALL SELECT 'dim_roster', 'mart', count(*), count(DISTINCT player_id)
    FROM {dim_roster}
    UNION ALL SELECT 'fct_player_salaries', 'mart', count(*), count(DISTINCT player_id)
    FROM {fct_player_salaries}
    UNION ALL SELECT 'player_performance_analysis', 'mart', count(*), count(DISTINCT player_id)
    FROM {player_performance_analysis}
    UNION ALL SELECT 'pitcher_salary_analysis', 'mart', count(*), count(DISTINCT player_id)
    FROM {pitcher_salary_analysis}
    UNION ALL SELECT 'time_spine_daily', 'mart', count(*), NULL
    FROM {default_spine}
),
tests AS (FROM {dq_staging_tests} UNION ALL FROM {dq_intermediate_tests} UNION ALL FROM {dq_mart_tests})
SELECT model_name, schema_name, if(schema_name = 'mart', 'table', 'view') AS materialization, row_count, player_count,
       count(status) AS tests_run, count(*) FILTER (status = 'warn') AS tests_warned
FROM sizes LEFT JOIN tests USING (model_name) GROUP BY ALL
