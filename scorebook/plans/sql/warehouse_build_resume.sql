SELECT 'dim_roster' AS model_name, 1 AS built_in_attempt, count(*) AS row_count, NULL::BIGINT AS total_salary
FROM {dim_roster}
UNION ALL SELECT 'fct_player_salaries', 1, count(*), sum(salary)::BIGINT FROM {fct_player_salaries}
UNION ALL SELECT 'player_performance_analysis', 2, count(*), sum(salary)::BIGINT FROM {player_performance_analysis}
UNION ALL SELECT 'pitcher_salary_analysis', 2, count(*), sum(salary)::BIGINT FROM {pitcher_salary_analysis}
UNION ALL SELECT 'time_spine_daily', 2, count(*), NULL FROM {default_spine}
