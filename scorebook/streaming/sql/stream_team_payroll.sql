SELECT team_id, year, count(*) AS contracts, coalesce(sum(salary), 0)::BIGINT AS total_salary,
       max(salary) AS max_salary
FROM (
    SELECT team_id, year, salary FROM raw_salaries ANTI JOIN {deciding_salary_changes} USING (player_id, year)
    UNION ALL SELECT team_id, year, salary FROM {deciding_salary_changes} WHERE NOT is_deleted
)
GROUP BY ALL
