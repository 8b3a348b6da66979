SELECT player_id, year, count(*) AS game_lines,
       coalesce(sum(COLUMNS('^(at_bats|hits|home_runs|rbi|stolen_bases|walks|strikeouts.*|win|save)$')), 0)::BIGINT
           AS '\1'
FROM {dated_lines} GROUP BY player_id, year
