WITH registered AS (SELECT player_id FROM raw_players WHERE player_id IS NOT NULL),
results(model_name, tests) AS (
    SELECT 'dim_roster', [
        ('not_null', 'player_id', count(*) - count(player_id)),
        ('not_null', 'full_name', count(*) - count(full_name)),
        ('not_null', 'position', count(*) - count(position)),
        ('unique', 'player_id', count(DISTINCT player_id) FILTER (uses > 1)),
        ('accepted_values', 'is_pitcher', count(DISTINCT is_pitcher) FILTER (is_pitcher NOT IN (true, false)))
    ] FROM (SELECT *, count(*) OVER (PARTITION BY player_id) AS uses FROM {dim_roster})
    UNION ALL
    SELECT 'fct_player_salaries', [
        ('not_null', 'player_salary_id', count(*) - count(player_salary_id)),
        ('not_null', 'player_id', count(*) - count(player_id)),
        ('not_null', 'year', count(*) - count(year)),
        ('not_null', 'salary', count(*) - count(salary)),
        ('not_null', 'salary_millions', count(*) - count(salary_millions)),
        ('unique', 'player_salary_id', count(DISTINCT player_salary_id) FILTER (uses > 1)),
        ('relationships', 'player_id', count(player_id) FILTER (player_id NOT IN (FROM registered))),
        ('accepted_values', 'is_pitcher', count(DISTINCT is_pitcher) FILTER (is_pitcher NOT IN (true, false)))
    ] FROM (SELECT *, count(*) OVER (PARTITION BY player_salary_id) AS uses FROM {fct_player_salaries})
    UNION ALL
    SELECT 'player_performance_analysis', [
        ('not_null', 'player_season_id', count(*) - count(player_season_id)),
        ('not_null', 'player_id', count(*) - count(player_id)),
        ('not_null', 'year', count(*) - count(year)),
        ('unique', 'player_season_id', count(DISTINCT player_season_id) FILTER (uses > 1)),
        ('relationships', 'player_id', count(player_id) FILTER (player_id NOT IN (FROM registered)))
    ] FROM (SELECT *, count(*) OVER (PARTITION BY player_season_id) AS uses FROM {player_performance_analysis})
    UNION ALL
    SELECT 'pitcher_salary_analysis', [
        ('not_null', 'player_id', count(*) - count(player_id)),
        ('not_null', 'year', count(*) - count(year)),
        ('not_null', 'salary', count(*) - count(salary)),
        ('relationships', 'player_id', count(player_id) FILTER (player_id NOT IN (FROM registered)))
    ] FROM {pitcher_salary_analysis}
)
SELECT model_name, test[1] AS test_type, test[2] AS column_name, test[3] AS failures,
       if(failures > 0, 'warn', 'pass') AS status
FROM (SELECT model_name, unnest(tests) AS test FROM results)
