SELECT game_id, player_id, game_date, min(full_name) AS full_name
FROM raw_game_stats JOIN {stg_players} USING (player_id)
WHERE game_id IS NOT NULL AND game_date IS NOT NULL AND innings_pitched >= 6 AND earned_runs <= 3
  AND position = 'Pitcher'
GROUP BY ALL
