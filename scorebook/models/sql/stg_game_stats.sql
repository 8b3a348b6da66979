SELECT * EXCLUDE (loaded_at, batted, pitched),
       round(hits / batted)::BIGINT AS batting_average,
       round((hits + walks) / nullif(batted + walks, 0))::BIGINT AS on_base_percentage,
       round(earned_runs * 9 / pitched)::BIGINT AS era,
       round((hits_allowed + walks_allowed) * 9 / pitched)::BIGINT AS whip
FROM (
    SELECT *, if(at_bats > 0, at_bats::DOUBLE, NULL) AS batted,
           if(innings_pitched > 0, innings_pitched::DOUBLE, NULL) AS pitched
    FROM raw_game_stats
)
