-- Assumes that no source is empty.
WITH cells AS (
    SELECT 'raw_game_stats' AS source_table, * FROM (SELECT COLUMNS(* EXCLUDE (loaded_at))::VARCHAR FROM raw_game_stats)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_players' AS source_table, * FROM (SELECT COLUMNS(* EXCLUDE (loaded_at))::VARCHAR FROM raw_players)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_salaries' AS source_table, * FROM (SELECT COLUMNS(* EXCLUDE (loaded_at))::VARCHAR FROM raw_salaries)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_teams' AS source_table, * FROM (SELECT COLUMNS(* EXCLUDE (loaded_at))::VARCHAR FROM raw_teams)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT source_table, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(*) FILTER (cell = '') AS empty_count, count(*) FILTER (cell LIKE ' %' OR cell LIKE '% ') AS padded_count,
       count(DISTINCT cell) AS distinct_count
FROM cells GROUP BY ALL
