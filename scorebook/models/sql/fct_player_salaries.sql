SELECT player_id || '_' || year AS player_salary_id, player_id, full_name, position, position_abbreviation, year,
       salary, salary / 1e6 AS salary_millions, team_name, league, division,
       position IS NOT DISTINCT FROM 'Pitcher' AS is_pitcher,
       if(year BETWEEN 1 AND 9999, make_date(year, 1, 1), NULL) AS season_date
FROM raw_salaries LEFT JOIN {stg_players} USING (player_id) LEFT JOIN raw_teams USING (team_id)
