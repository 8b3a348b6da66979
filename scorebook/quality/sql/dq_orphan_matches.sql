WITH orphans AS (
    SELECT player_id, count(*) AS source_rows
    FROM (SELECT player_id FROM raw_game_stats UNION ALL SELECT player_id FROM raw_salaries)
    ANTI JOIN raw_players USING (player_id)
    WHERE player_id IS NOT NULL GROUP BY ALL
)
SELECT orphans.player_id, source_rows, count(DISTINCT known.player_id) AS candidates,
       if(candidates = 1, min(known.player_id), NULL) AS suggested_player_id
FROM orphans LEFT JOIN raw_players AS known ON upper(trim(orphans.player_id, ' ')) = upper(trim(known.player_id, ' '))
GROUP BY orphans.player_id, source_rows
