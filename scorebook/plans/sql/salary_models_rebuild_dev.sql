WITH early_salaries AS (SELECT * FROM raw_salaries WHERE loaded_at < TIMESTAMP '2024-01-01')
SELECT model_name, 'dev_analyst' AS schema_name,
       model_name IN ('stg_salaries', 'int_player_value_analysis', 'fct_player_salaries',
                      'player_performance_analysis', 'pitcher_salary_analysis') AS rebuilt,
       early.row_count AS rows_before, late.row_count AS rows_after
FROM (WITH raw_salaries AS (FROM early_salaries) FROM {model_row_counts}) AS early
JOIN {model_row_counts} AS late USING (model_name)
