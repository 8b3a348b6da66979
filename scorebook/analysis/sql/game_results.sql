WITH sides AS (
    SELECT game_id, opponent_team_id AS team_id, coalesce(sum(runs), 0) AS conceded, min(game_date) AS game_date
    FROM raw_game_stats WHERE game_date IS NOT NULL AND opponent_team_id IS NOT NULL GROUP BY 1, 2
    QUALIFY count(*) OVER (PARTITION BY game_id) = 2
)
SELECT year(least(own.game_date, other.game_date))::INTEGER AS year, own.team_id, other.team_id AS opponent_id,
       other.conceded AS scored, own.conceded
FROM sides AS own JOIN sides AS other ON own.game_id = other.game_id AND own.team_id != other.team_id
