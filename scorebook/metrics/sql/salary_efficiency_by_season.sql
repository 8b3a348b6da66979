SELECT season_date, coalesce(sum(salary), 0) / 1e6 AS total_salary_millions,
       avg(cost_per_hit) AS salary_per_hit, avg(cost_per_home_run) AS salary_per_home_run,
       avg(cost_per_win) AS salary_per_win
FROM {both_facts} GROUP BY ALL
