WITH cells AS (
    SELECT 'player__' || name AS dimension, value
    FROM (SELECT COLUMNS('^(full_name|position.*|is_pitcher|team_name|league|division)$')::VARCHAR FROM {dim_roster})
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'player_salary__' || name, value
    FROM (SELECT COLUMNS('^(position|is_pitcher|team_name|league|division)$')::VARCHAR FROM {fct_player_salaries})
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'player_season__' || name, value
    FROM (SELECT full_name, position FROM {player_performance_analysis})
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
)
SELECT dimension, value, count(*) AS row_count FROM cells GROUP BY ALL
