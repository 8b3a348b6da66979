SELECT DISTINCT player_id, year AS contract_year, salary, team_id, team_name, league
FROM raw_players
LEFT JOIN (
    SELECT DISTINCT ON (player_id) * FROM raw_salaries WHERE year <= 2024
    ORDER BY year DESC, loaded_at DESC, salary DESC NULLS LAST, team_id DESC NULLS LAST
) USING (player_id)
LEFT JOIN (
    SELECT DISTINCT ON (team_id) * FROM raw_teams
    ORDER BY loaded_at DESC, team_name DESC NULLS LAST, league DESC NULLS LAST
) USING (team_id)
WHERE player_id IS NOT NULL
