-- Each mart row with its key, and its other columns as a list of names and a list of values.
WITH mart_rows AS (
    SELECT 'fct_player_salaries' AS model_name, player_id, year, to_json(mart) AS cells
    FROM {fct_player_salaries} AS mart
    UNION ALL
    SELECT 'player_performance_analysis', player_id, year, to_json(mart) FROM {player_performance_analysis} AS mart
    UNION ALL
    SELECT 'dim_roster', player_id, NULL, to_json(mart) FROM {dim_roster} AS mart
)
SELECT model_name, player_id, year, json_keys(cells) AS names, json_extract(cells, '$.*')::VARCHAR[] AS cell_values
FROM mart_rows
