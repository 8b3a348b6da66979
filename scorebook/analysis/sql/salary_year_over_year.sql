WITH pay AS (
    SELECT player_id, year, max(salary) AS salary FROM raw_salaries
    WHERE player_id IS NOT NULL AND year IS NOT NULL AND salary IS NOT NULL GROUP BY ALL
)
SELECT pay.*, earlier.salary AS previous_salary, pay.salary - earlier.salary AS salary_change,
       if(earlier.salary > 0, salary_change / earlier.salary, NULL) AS change_ratio,
       cume_dist() OVER (PARTITION BY pay.year ORDER BY pay.salary) AS salary_percentile
FROM pay LEFT JOIN pay AS earlier ON earlier.player_id = pay.player_id AND earlier.year = pay.year::BIGINT - 1
