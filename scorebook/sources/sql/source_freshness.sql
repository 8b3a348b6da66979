SELECT *, date_diff('microsecond', max_loaded_at, TIMESTAMP '2024-10-01 12:00:00') / 3.6e9 AS age_hours,
       CASE WHEN age_hours <= 24 THEN 'pass' WHEN age_hours <= 48 THEN 'warn' ELSE 'error' END AS status
FROM (
    SELECT 'raw_game_stats' AS source_table, max(loaded_at) AS max_loaded_at FROM raw_game_stats
    UNION ALL SELECT 'raw_players', max(loaded_at) FROM raw_players
    UNION ALL SELECT 'raw_salaries', max(loaded_at) FROM raw_salaries
    UNION ALL SELECT 'raw_teams', max(loaded_at) FROM raw_teams
)
