SELECT rule_name, game_id, player_id, game_date, loaded_at
FROM (
    SELECT 'hits_within_at_bats' AS rule_name, * FROM raw_game_stats WHERE hits > at_bats
    UNION ALL SELECT 'home_runs_within_hits', * FROM raw_game_stats WHERE home_runs > hits
    UNION ALL SELECT 'at_bats_not_negative', * FROM raw_game_stats WHERE at_bats < 0
    UNION ALL SELECT 'one_decision', * FROM raw_game_stats WHERE win + loss > 1
    UNION ALL SELECT 'innings_in_thirds', * FROM raw_game_stats WHERE right(innings_pitched::VARCHAR, 1) > '2'
)
