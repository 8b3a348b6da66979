WITH days AS (
    SELECT player_id, year, game_date, coalesce(max(hits) > 0, false) AS had_hit,
           row_number() OVER (PARTITION BY player_id, year ORDER BY game_date) AS day_number
    FROM {dated_lines} WHERE at_bats > 0 GROUP BY player_id, year, game_date
),
hit_days AS (
    SELECT *, day_number - row_number() OVER (PARTITION BY player_id, year ORDER BY game_date) AS streak
    FROM days WHERE had_hit
)
SELECT player_id, year, count(*) AS streak_days, min(game_date) AS first_date, max(game_date) AS last_date
FROM hit_days GROUP BY player_id, year, streak
QUALIFY row_number() OVER (PARTITION BY player_id, year ORDER BY streak_days DESC, first_date) = 1
