WITH registered AS (SELECT player_id FROM raw_players WHERE player_id IS NOT NULL),
results(model_name, tests) AS (
    SELECT 'stg_players', [
        ('not_null', 'player_id', count(*) - count(player_id)),
        ('not_null', 'full_name', count(*) - count(full_name)),
        ('not_null', 'position', count(*) - count(position)),
        ('not_null', 'position_abbreviation', count(*) - count(position_abbreviation)),
        ('unique', 'player_id', count(DISTINCT player_id) FILTER (uses > 1)),
        ('accepted_values', 'position',
         count(DISTINCT position) FILTER (position NOT IN (SELECT position FROM {position_codes}))),
        ('accepted_values', 'position_abbreviation',
         count(DISTINCT position_abbreviation)
                 FILTER (position_abbreviation NOT IN (SELECT code FROM {position_codes})))
    ] FROM (SELECT *, count(*) OVER (PARTITION BY player_id) AS uses FROM {stg_players})
    UNION ALL
    SELECT 'stg_salaries', [
        ('not_null', 'player_id', count(*) - count(player_id)),
        ('not_null', 'year', count(*) - count(year)),
        ('not_null', 'salary', count(*) - count(salary)),
        ('not_null', 'salary_millions', count(*) - count(salary_millions)),
        ('relationships', 'player_id', count(player_id) FILTER (player_id NOT IN (FROM registered)))
    ] FROM {stg_salaries}
    UNION ALL
    SELECT 'stg_teams', [
        ('not_null', 'team_id', count(*) - count(team_id)),
        ('not_null', 'team_name', count(*) - count(team_name)),
        ('not_null', 'league', count(*) - count(league)),
        ('not_null', 'division', count(*) - count(division)),
        ('unique', 'team_id', count(DISTINCT team_id) FILTER (uses > 1)),
        ('accepted_values', 'league', count(DISTINCT league) FILTER (league NOT IN ('National', 'American')))
    ] FROM (SELECT *, count(*) OVER (PARTITION BY team_id) AS uses FROM {stg_teams})
    UNION ALL
    SELECT 'stg_game_stats', [
        ('not_null', 'game_id', count(*) - count(game_id)),
        ('not_null', 'player_id', count(*) - count(player_id)),
        ('not_null', 'game_date', count(*) - count(game_date)),
        ('relationships', 'player_id', count(player_id) FILTER (player_id NOT IN (FROM registered)))
    ] FROM {stg_game_stats}
)
SELECT model_name, test[1] AS test_type, test[2] AS column_name, test[3] AS failures,
       if(failures > 0, 'warn', 'pass') AS status
FROM (SELECT model_name, unnest(tests) AS test FROM results)
