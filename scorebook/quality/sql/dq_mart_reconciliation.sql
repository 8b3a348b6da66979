SELECT *, source_salary = mart_salary AND source_hits = mart_hits AS balanced
FROM (
    SELECT year, coalesce(sum(COLUMNS('^(source|mart)_.*')), 0)::BIGINT AS '\0'
    FROM (
        SELECT year, salary AS source_salary FROM raw_salaries
        UNION ALL BY NAME SELECT year, salary AS mart_salary FROM {fct_player_salaries}
        UNION ALL BY NAME SELECT year(game_date)::INTEGER AS year, hits AS source_hits FROM raw_game_stats
        UNION ALL BY NAME SELECT year, total_hits AS mart_hits FROM {player_performance_analysis}
    )
    GROUP BY year
)
