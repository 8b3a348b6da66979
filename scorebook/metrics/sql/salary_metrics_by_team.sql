SELECT team_name, league, division, season_date, coalesce(sum(salary), 0)::BIGINT AS total_salary,
       avg(salary) AS average_salary, max(salary) AS max_salary, count(player_salary_id) AS contract_count
FROM {fct_player_salaries} GROUP BY ALL
