SELECT season_date, coalesce(sum(total_hits), 0)::BIGINT AS total_hits,
       coalesce(sum(total_home_runs), 0)::BIGINT AS total_home_runs,
       coalesce(sum(total_rbi), 0)::BIGINT AS total_rbi,
       coalesce(sum(total_stolen_bases), 0)::BIGINT AS total_stolen_bases,
       coalesce(sum(total_runs), 0)::BIGINT AS total_runs,
       avg(season_batting_average) AS average_batting_average
FROM {player_performance_analysis} GROUP BY ALL
