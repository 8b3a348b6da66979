SELECT league, season_date, coalesce(sum(salary), 0) / 1e6 AS total_salary_millions,
       avg(salary) / 1e6 AS average_salary_millions, count(player_salary_id) AS contract_count
FROM {fct_player_salaries} GROUP BY ALL
