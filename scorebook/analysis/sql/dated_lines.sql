SELECT *, year(game_date)::INTEGER AS year FROM raw_game_stats WHERE player_id IS NOT NULL AND game_date IS NOT NULL
