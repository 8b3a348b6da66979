SELECT year, category, player_id, full_name, total,
       (rank() OVER (PARTITION BY year, category ORDER BY total DESC))::INTEGER AS place
FROM {season_sums} UNPIVOT (total FOR category IN (hits, home_runs, rbi, stolen_bases, win, save, strikeouts_pitched))
LEFT JOIN (SELECT player_id, min(full_name) AS full_name FROM {stg_players} GROUP BY ALL) USING (player_id)
WHERE player_id != 'P000000001' AND total > 0
QUALIFY place <= 10
