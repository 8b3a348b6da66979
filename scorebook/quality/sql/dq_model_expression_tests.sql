WITH tests(model_name, test_name, rows_tested, failures) AS (
    SELECT 'stg_salaries', 'salary_positive', count(*), count(*) FILTER (salary <= 0) FROM {stg_salaries}
    UNION ALL SELECT 'stg_game_stats', 'average_at_most_one', count(*), count(*) FILTER (batting_average > 1)
    FROM {stg_game_stats}
    UNION ALL SELECT 'int_pitcher_performance_trends', 'strikeout_rate_possible', count(*),
                     count(*) FILTER (k_per_9 > 27)
    FROM {int_pitcher_performance_trends}
    UNION ALL SELECT 'int_player_value_analysis', 'position_has_peers', count(*),
                     count(*) FILTER (league_avg_home_runs IS NULL)
    FROM {int_player_value_analysis}
    UNION ALL SELECT 'dim_roster', 'age_plausible', count(*), count(*) FILTER (age < 16 OR age > 60) FROM {dim_roster}
    UNION ALL SELECT 'fct_player_salaries', 'team_named', count(*), count(*) FILTER (team_name IS NULL)
    FROM {fct_player_salaries}
    UNION ALL SELECT 'player_performance_analysis', 'era_plausible', count(*), count(*) FILTER (season_era > 20)
    FROM {player_performance_analysis}
    UNION ALL SELECT 'pitcher_salary_analysis', 'salary_within_range', count(*),
                     count(*) FILTER (salary < min_salary OR salary > max_salary)
    FROM {pitcher_salary_analysis}
)
SELECT *, if(failures > 0, 'warn', 'pass') AS status FROM tests
