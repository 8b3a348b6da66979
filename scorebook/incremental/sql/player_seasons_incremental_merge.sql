SELECT player_id, year(game_date)::INTEGER AS year, count(*) AS game_lines,
       sum(COLUMNS('^(at_bats|hits|home_runs|earned_runs)$'))::BIGINT AS 'total_\1',
       sum(innings_pitched)::DECIMAL(18, 1) AS total_innings_pitched,
       if(sum(innings_pitched) > 0, round(sum(earned_runs) * 9 / sum(innings_pitched)::DOUBLE), NULL)::BIGINT
           AS season_era,
       max(CASE WHEN loaded_at < '2024-01-01' THEN 1 WHEN loaded_at < '2024-07-01' THEN 2 ELSE 3 END) AS last_load
FROM raw_game_stats GROUP BY ALL
