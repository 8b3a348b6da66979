-- The rows of both facts, each with nulls in the other's measures. Here, salary is that of the contracts only.
SELECT player_id, season_date, player_salary_id, salary FROM {fct_player_salaries}
UNION ALL BY NAME
SELECT * EXCLUDE (full_name, position, salary) FROM {player_performance_analysis}
