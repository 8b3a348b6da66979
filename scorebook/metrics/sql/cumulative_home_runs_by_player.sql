SELECT player_id, spine.season_date, coalesce(sum(total_home_runs), 0)::BIGINT AS cumulative_home_runs
FROM {spine_years} AS spine JOIN {player_performance_analysis} AS fact ON fact.season_date <= spine.season_date
GROUP BY ALL
