WITH totals AS (
    SELECT player_id, year(game_date)::INTEGER AS year,
           sum(COLUMNS('^(at_bats|hits|runs|home_runs|rbi|stolen_bases|walks|strikeouts)$'))::BIGINT AS 'total_\1',
           sum(innings_pitched)::DECIMAL(18, 1) AS total_innings_pitched,
           sum(COLUMNS('^(earned_runs|hits_allowed|walks_allowed|strikeouts_pitched)$'))::BIGINT AS 'total_\1',
           sum(win)::BIGINT AS total_wins, sum(loss)::BIGINT AS total_losses, sum(save)::BIGINT AS total_saves
    FROM raw_game_stats GROUP BY ALL
)
SELECT player_id || '_' || year AS player_season_id, player_id, full_name, position, totals.* EXCLUDE (player_id),
       round(total_hits / if(total_at_bats > 0, total_at_bats, NULL))::BIGINT AS season_batting_average,
       round(total_earned_runs * 9 / if(total_innings_pitched > 0, total_innings_pitched::DOUBLE, NULL))::BIGINT
           AS season_era,
       salary, salary / 1e6 AS salary_millions,
       if(salary > 0 AND total_hits > 0, round(salary / total_hits), NULL)::BIGINT AS cost_per_hit,
       if(salary > 0 AND total_home_runs > 0, round(salary / total_home_runs), NULL)::BIGINT AS cost_per_home_run,
       if(salary > 0 AND total_wins > 0, round(salary / total_wins), NULL)::BIGINT AS cost_per_win,
       if(year BETWEEN 1 AND 9999, make_date(year, 1, 1), NULL) AS season_date
FROM totals LEFT JOIN {stg_players} USING (player_id) LEFT JOIN raw_salaries USING (player_id, year)
