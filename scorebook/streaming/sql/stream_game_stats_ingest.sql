SELECT year(game_date)::INTEGER AS year,
       CASE WHEN game_id IS NULL OR player_id IS NULL OR game_date IS NULL THEN 'missing_key'
            WHEN player_id IN (SELECT player_id FROM raw_players) THEN 'accepted'
            ELSE 'unknown_player' END AS outcome,
       count(*) AS game_lines, coalesce(sum(hits), 0)::BIGINT AS hits,
       coalesce(sum(home_runs), 0)::BIGINT AS home_runs
FROM raw_game_stats GROUP BY 1, 2
