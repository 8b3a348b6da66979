WITH registered AS (SELECT player_id FROM raw_players WHERE player_id IS NOT NULL),
results(model_name, tests) AS (
    SELECT 'int_pitcher_performance_trends', [
        ('not_null', 'player_id', count(*) - count(player_id)),
        ('not_null', 'game_date', count(*) - count(game_date)),
        ('relationships', 'player_id', count(player_id) FILTER (player_id NOT IN (FROM registered))),
        ('accepted_values', 'quality_start', count(DISTINCT quality_start) FILTER (quality_start NOT IN (0, 1)))
    ] FROM {int_pitcher_performance_trends}
    UNION ALL
    SELECT 'int_player_value_analysis', [
        ('not_null', 'player_id', count(*) - count(player_id)),
        ('not_null', 'year', count(*) - count(year)),
        ('relationships', 'player_id', count(player_id) FILTER (player_id NOT IN (FROM registered)))
    ] FROM {int_player_value_analysis}
)
SELECT model_name, test[1] AS test_type, test[2] AS column_name, test[3] AS failures,
       if(failures > 0, 'warn', 'pass') AS status
FROM (SELECT model_name, unnest(tests) AS test FROM results)
