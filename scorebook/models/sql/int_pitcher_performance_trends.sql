WITH outings AS (
    SELECT player_id, full_name, game_date, innings_pitched, earned_runs, hits_allowed, walks_allowed,
           strikeouts_pitched, win, loss, save,
           round(strikeouts_pitched / innings_pitched::DOUBLE * 9)::BIGINT AS k_per_9,
           round(walks_allowed / innings_pitched::DOUBLE * 9)::BIGINT AS bb_per_9,
           round(hits_allowed / innings_pitched::DOUBLE * 9)::BIGINT AS h_per_9,
           coalesce(innings_pitched >= 6 AND earned_runs <= 3, false)::INTEGER AS quality_start,
           (50 + 2 * innings_pitched + strikeouts_pitched - 2 * hits_allowed - 2 * walks_allowed
            - 4 * earned_runs)::DECIMAL(18, 1) AS game_score
    FROM raw_game_stats JOIN {stg_players} USING (player_id)
    WHERE innings_pitched > 0 AND position = 'Pitcher'
)
SELECT *, (sum(innings_pitched) OVER season)::DECIMAL(18, 1) AS season_innings,
       (sum(earned_runs) OVER season)::BIGINT AS season_earned_runs,
       (sum(strikeouts_pitched) OVER season)::BIGINT AS season_strikeouts,
       (sum(quality_start) OVER season)::BIGINT AS season_quality_starts,
       round(season_earned_runs * 9 / season_innings::DOUBLE)::BIGINT AS season_era
FROM outings WHERE game_date IS NOT NULL
WINDOW season AS (PARTITION BY player_id, year(game_date))
UNION ALL BY NAME
SELECT * FROM outings WHERE game_date IS NULL
