WITH game_days AS (
    SELECT game_date, count(*) AS lines, sum(hits) AS hit, sum(home_runs) AS homered FROM raw_game_stats GROUP BY ALL
),
active AS (
    SELECT date_day, count(DISTINCT player_id) AS players
    FROM {default_spine} JOIN raw_game_stats ON game_date BETWEEN date_day - 29 AND date_day GROUP BY ALL
)
SELECT date_day, coalesce(sum(lines) FILTER (game_date = date_day), 0)::BIGINT AS game_lines,
       coalesce(sum(hit) FILTER (game_date = date_day), 0)::BIGINT AS hits,
       coalesce(sum(homered) FILTER (game_date = date_day), 0)::BIGINT AS home_runs,
       coalesce(sum(homered) FILTER (game_date >= date_day - 29), 0)::BIGINT AS home_runs_30d,
       coalesce(sum(homered) FILTER (year(game_date) = year(date_day)), 0)::BIGINT AS home_runs_season_to_date,
       coalesce(max(players), 0) AS players_30d
FROM {default_spine} LEFT JOIN active USING (date_day) LEFT JOIN game_days ON game_date <= date_day
GROUP BY date_day
