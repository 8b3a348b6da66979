SELECT roster.full_name, season_date, coalesce(sum(total_home_runs), 0)::BIGINT AS total_home_runs,
       coalesce(sum(total_rbi), 0)::BIGINT AS total_rbi, avg(cost_per_home_run) AS salary_per_home_run
FROM {player_performance_analysis} LEFT JOIN {dim_roster} AS roster USING (player_id) GROUP BY ALL
