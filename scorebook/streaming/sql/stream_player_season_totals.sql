SELECT player_id, year(game_date)::INTEGER AS year, count(*) AS game_lines,
       coalesce(sum(at_bats), 0)::BIGINT AS at_bats,
       coalesce(sum(hits), 0)::BIGINT AS hits,
       coalesce(sum(home_runs), 0)::BIGINT AS home_runs,
       coalesce(sum(earned_runs), 0)::BIGINT AS earned_runs,
       coalesce(sum(innings_pitched), 0)::DECIMAL(18, 1) AS innings_pitched
FROM (
    SELECT DISTINCT * FROM raw_game_stats WHERE NOT (game_id IS NULL OR player_id IS NULL OR game_date IS NULL)
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY game_id, player_id)
)
GROUP BY ALL
