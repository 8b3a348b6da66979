WITH cells AS (
    UNPIVOT (
        SELECT 'raw_game_stats' AS source_table, loaded_at, COLUMNS(* EXCLUDE loaded_at) IS NULL FROM raw_game_stats
        UNION ALL BY NAME
        SELECT 'raw_players' AS source_table, loaded_at, COLUMNS(* EXCLUDE loaded_at) IS NULL FROM raw_players
        UNION ALL BY NAME
        SELECT 'raw_salaries' AS source_table, loaded_at, COLUMNS(* EXCLUDE loaded_at) IS NULL FROM raw_salaries
        UNION ALL BY NAME
        SELECT 'raw_teams' AS source_table, loaded_at, COLUMNS(* EXCLUDE loaded_at) IS NULL FROM raw_teams
    ) ON COLUMNS(* EXCLUDE (source_table, loaded_at)) INTO NAME column_name VALUE is_null
),
months AS (
    SELECT source_table, column_name, date_trunc('month', loaded_at)::DATE AS load_month, count(*) AS row_count,
           count(*) FILTER (is_null) AS null_count
    FROM cells GROUP BY ALL
),
compared AS (
    SELECT *, sum(row_count) OVER earlier AS earlier_rows, sum(null_count) OVER earlier / earlier_rows AS share
    FROM months
    WINDOW earlier AS (
        PARTITION BY source_table, column_name ORDER BY load_month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT * EXCLUDE (earlier_rows, share), row_count * share AS expected_nulls,
       (null_count - expected_nulls) / sqrt(expected_nulls * (1 - share) * (1 + row_count / earlier_rows) + 1)
           AS deviations,
       if(deviations > 5 AND null_count / row_count - share >= 0.02, 'warn', 'pass') AS status
FROM compared
