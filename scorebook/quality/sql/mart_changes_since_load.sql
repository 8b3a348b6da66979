WITH early_lines AS (FROM raw_game_stats WHERE loaded_at < TIMESTAMP '2024-07-01'),
early_players AS (FROM raw_players WHERE loaded_at < TIMESTAMP '2024-07-01'),
early_salaries AS (FROM raw_salaries WHERE loaded_at < TIMESTAMP '2024-07-01'),
early_teams AS (FROM raw_teams WHERE loaded_at < TIMESTAMP '2024-07-01'),
old_rows AS (
    WITH raw_game_stats AS (FROM early_lines), raw_players AS (FROM early_players),
         raw_salaries AS (FROM early_salaries), raw_teams AS (FROM early_teams)
    FROM {mart_cells}
),
new_rows AS (FROM {mart_cells}),
unmatched AS (
    SELECT *, false AS is_new FROM (FROM old_rows EXCEPT ALL FROM new_rows)
    UNION ALL
    SELECT *, true FROM (FROM new_rows EXCEPT ALL FROM old_rows)
),
per_column AS (
    SELECT model_name, player_id, year, name, place, count(DISTINCT coalesce(cell, 'null')) > 1 AS varies,
           count(*) FILTER (NOT is_new) AS rows_removed, count(*) FILTER (is_new) AS rows_added
    FROM (SELECT *, unnest(names) AS name, generate_subscripts(names, 1) AS place, unnest(cell_values) AS cell
          FROM unmatched)
    GROUP BY ALL
)
SELECT model_name, player_id, year,
       CASE WHEN rows_removed = 0 THEN 'added' WHEN rows_added = 0 THEN 'removed' ELSE 'changed' END AS change,
       rows_removed, rows_added,
       string_agg(name, ',' ORDER BY place) FILTER (varies AND rows_removed > 0 AND rows_added > 0) AS changed_columns
FROM per_column GROUP BY model_name, player_id, year, rows_removed, rows_added
