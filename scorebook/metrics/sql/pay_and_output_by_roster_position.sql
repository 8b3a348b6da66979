SELECT position, season_date, coalesce(sum(salary), 0)::BIGINT AS total_salary,
       count(player_salary_id) AS contract_count, coalesce(sum(total_home_runs), 0)::BIGINT AS total_home_runs,
       coalesce(sum(total_wins), 0)::BIGINT AS total_wins
FROM {both_facts} LEFT JOIN {dim_roster} USING (player_id) GROUP BY ALL
