SELECT loaded_at::DATE AS load_date, count(*) AS game_lines,
       count(*) FILTER (loaded_at::DATE - game_date > 2) AS late_lines,
       count(*) FILTER (game_id IS NULL OR player_id IS NULL OR game_date IS NULL) AS missing_key_lines,
       max(loaded_at::DATE - game_date)::INTEGER AS max_delay_days
FROM raw_game_stats GROUP BY ALL
