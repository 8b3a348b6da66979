WITH sides AS (
    SELECT game_id, opponent_team_id AS team_id FROM raw_game_stats
    WHERE game_date IS NOT NULL AND opponent_team_id IS NOT NULL GROUP BY 1, 2
    QUALIFY count(*) OVER (PARTITION BY game_id) = 2
),
stints AS (
    SELECT player_id, year(game_date)::INTEGER AS year, sides.team_id,
           count(*) AS game_lines, min(game_date) AS first_date, max(game_date) AS last_date,
           coalesce(sum(at_bats), 0)::BIGINT AS at_bats, coalesce(sum(hits), 0)::BIGINT AS hits,
           coalesce(sum(home_runs), 0)::BIGINT AS home_runs,
           coalesce(sum(innings_pitched), 0)::DECIMAL(18, 1) AS innings_pitched, coalesce(sum(win), 0)::BIGINT AS wins
    FROM raw_game_stats AS lines
    LEFT JOIN sides ON lines.game_id = sides.game_id AND lines.opponent_team_id != sides.team_id AND game_date IS NOT NULL
    GROUP BY 1, 2, 3
),
pay AS (SELECT player_id, year, team_id, sum(salary)::BIGINT AS salary FROM raw_salaries GROUP BY ALL)
SELECT stints.*, salary FROM stints LEFT JOIN pay USING (player_id, year, team_id)
