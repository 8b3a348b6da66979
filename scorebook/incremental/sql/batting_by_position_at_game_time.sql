SELECT year(game_date)::INTEGER AS year, position, change_id IS NOT NULL AS has_record, count(*) AS game_lines,
       coalesce(sum(at_bats), 0)::BIGINT AS at_bats,
       coalesce(sum(hits), 0)::BIGINT AS hits,
       coalesce(sum(home_runs), 0)::BIGINT AS home_runs
FROM raw_game_stats AS line
ASOF LEFT JOIN {player_versions} AS saved ON line.player_id = saved.player_id AND game_date::TIMESTAMP >= changed_at
GROUP BY ALL
