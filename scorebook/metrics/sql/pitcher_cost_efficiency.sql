SELECT full_name, season_date, coalesce(sum(total_wins), 0)::BIGINT AS total_wins, avg(season_era) AS average_era,
       coalesce(sum(salary), 0) / 1e6 AS total_salary_millions, avg(cost_per_win) AS salary_per_win
FROM {both_facts} LEFT JOIN {dim_roster} USING (player_id) GROUP BY ALL
