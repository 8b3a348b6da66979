SELECT year, player_id, full_name, salary, salary_millions, count(DISTINCT player_id) OVER season AS total_pitchers,
       sum(salary) OVER season / 1e6 AS team_total_salary_millions,
       avg(salary) OVER season / 1e6 AS team_avg_salary_millions,
       min(salary) OVER season AS min_salary, max(salary) OVER season AS max_salary
FROM {fct_player_salaries} WHERE position = 'Pitcher' AND year >= 2019
WINDOW season AS (PARTITION BY year)
