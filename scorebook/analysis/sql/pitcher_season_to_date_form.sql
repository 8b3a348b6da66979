SELECT player_id, game_date, (sum(innings) OVER season)::DECIMAL(18, 1) AS innings_to_date,
       9 * sum(earned) OVER season / (sum(innings) OVER season)::DOUBLE AS era_to_date,
       9 * sum(earned) OVER recent / (sum(innings) OVER recent)::DOUBLE AS era_last_5,
       (game_date - lag(game_date) OVER season)::INTEGER AS days_since_last
FROM (
    SELECT player_id, year, game_date, sum(innings_pitched) AS innings, coalesce(sum(earned_runs), 0) AS earned
    FROM {dated_lines}
    WHERE innings_pitched > 0 AND player_id IN (SELECT player_id FROM raw_players WHERE position = 'Pitcher')
    GROUP BY ALL
)
WINDOW season AS (PARTITION BY player_id, year ORDER BY game_date),
       recent AS (PARTITION BY player_id, year ORDER BY game_date ROWS 4 PRECEDING)
