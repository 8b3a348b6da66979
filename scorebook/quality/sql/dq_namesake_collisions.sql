SELECT full_name, year, count(DISTINCT player_id) AS players, min(player_id) AS first_player_id,
       max(player_id) AS last_player_id
FROM (SELECT player_id, year FROM raw_salaries UNION SELECT player_id, year(game_date)::INTEGER FROM raw_game_stats)
JOIN {stg_players} USING (player_id)
WHERE full_name IS NOT NULL AND year IS NOT NULL GROUP BY ALL HAVING players > 1
