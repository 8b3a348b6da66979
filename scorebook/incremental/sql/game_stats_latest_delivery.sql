SELECT DISTINCT *, year(game_date)::INTEGER AS year FROM raw_game_stats
QUALIFY game_id IS NULL OR player_id IS NULL OR loaded_at = max(loaded_at) OVER (PARTITION BY game_id, player_id)
