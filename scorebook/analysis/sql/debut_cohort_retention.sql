WITH played AS (SELECT DISTINCT player_id, year FROM {dated_lines} WHERE player_id != 'P000000001'),
debuts AS (SELECT player_id, min(year) AS debut_year FROM played GROUP BY player_id),
cohorts AS (SELECT debut_year, count(*) AS debutants FROM debuts GROUP BY debut_year),
pay AS (SELECT player_id, year, max(salary) AS salary FROM raw_salaries GROUP BY player_id, year)
SELECT debut_year, year, count(*) AS players, avg(salary) AS average_salary, count(*) / debutants AS retained_share
FROM played JOIN debuts USING (player_id) JOIN cohorts USING (debut_year) LEFT JOIN pay USING (player_id, year)
GROUP BY debut_year, year, debutants
