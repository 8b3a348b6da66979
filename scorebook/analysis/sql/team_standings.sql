SELECT year, team_id, count(*) AS games, count(*) FILTER (scored > conceded) AS wins,
       count(*) FILTER (scored < conceded) AS losses, count(*) FILTER (scored = conceded) AS ties,
       sum(scored)::BIGINT AS runs_scored, sum(conceded)::BIGINT AS runs_conceded,
       (wins + ties / 2) / games AS win_share
FROM {game_results} GROUP BY year, team_id
