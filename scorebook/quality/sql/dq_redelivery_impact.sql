SELECT player_id, year(game_date)::INTEGER AS year, count(*) AS excess_lines,
       coalesce(sum(COLUMNS('^(at_bats|hits|home_runs)$')), 0)::BIGINT AS 'excess_\1'
FROM (FROM raw_game_stats EXCEPT ALL SELECT * EXCLUDE (year) FROM {game_stats_latest_delivery})
GROUP BY player_id, year
