SELECT league, season_date, count(player_salary_id) AS contract_count,
       coalesce(sum(salary), 0)::BIGINT AS total_salary, avg(salary) AS average_salary
FROM {fct_player_salaries}
WHERE player_id IN (
    SELECT player_id FROM {player_performance_analysis} GROUP BY player_id HAVING sum(total_home_runs) >= 10
)
GROUP BY league, season_date
