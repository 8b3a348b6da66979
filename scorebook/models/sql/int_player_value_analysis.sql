WITH seasons AS (
    SELECT player_id, full_name, position, year(game_date)::INTEGER AS year,
           sum(COLUMNS('^(at_bats|hits|home_runs|rbi|stolen_bases|walks|strikeouts)$'))::BIGINT AS 'total_\1',
           sum(innings_pitched)::DECIMAL(18, 1) AS total_innings_pitched,
           sum(COLUMNS('^(earned_runs|strikeouts_pitched)$'))::BIGINT AS 'total_\1',
           sum(win)::BIGINT AS total_wins, sum(loss)::BIGINT AS total_losses, sum(save)::BIGINT AS total_saves
    FROM raw_game_stats JOIN {stg_players} USING (player_id)
    GROUP BY ALL
),
rated AS (
    SELECT *, round(total_hits / if(total_at_bats > 0, total_at_bats, NULL))::BIGINT AS batting_average,
           round(total_earned_runs * 9 / if(total_innings_pitched > 0, total_innings_pitched::DOUBLE, NULL))::BIGINT
               AS era
    FROM seasons
),
peers(year, position, league_avg_batting, league_avg_era, league_avg_home_runs, league_avg_rbi,
      league_avg_stolen_bases, league_avg_wins, league_avg_saves) AS (
    SELECT year, position, avg(batting_average), avg(era),
           avg(COLUMNS('^total_(home_runs|rbi|stolen_bases|wins|saves)$'))
    FROM rated GROUP BY ALL
)
SELECT rated.*, salary, salary / 1e6 AS salary_millions, peers.* EXCLUDE (year, position),
       round((batting_average - league_avg_batting) / nullif(league_avg_batting * 100 + 1, 0))::BIGINT
           AS batting_avg_vs_league_pct,
       round((league_avg_era - era) / nullif(league_avg_era * 100 + 1, 0))::BIGINT AS era_vs_league_pct,
       round(salary / (1 + CASE WHEN position = 'Pitcher' THEN if(total_wins > 0, total_wins, NULL)
                                WHEN position IS NOT NULL THEN if(total_home_runs > 0, total_home_runs, NULL)
                           END))::BIGINT AS cost_per_primary_stat,
       round(if(position = 'Pitcher',
                3 * total_wins + 2 * total_saves + 0.1 * total_strikeouts_pitched - 2 * total_earned_runs,
                4 * total_home_runs + 3 * total_rbi + 2 * total_stolen_bases + total_hits))::BIGINT AS value_score,
       round(value_score / if(salary > 0, salary_millions, NULL))::BIGINT AS value_efficiency
FROM rated LEFT JOIN raw_salaries USING (player_id, year) LEFT JOIN peers USING (year, position)
