SELECT player_id, full_name, position, position_abbreviation, birth_date, height, weight, throws, bats, featured.*,
       (2024 - year(birth_date))::INTEGER AS age, position IS NOT DISTINCT FROM 'Pitcher' AS is_pitcher
FROM {stg_players}
LEFT JOIN (
    SELECT team_name, city AS team_city, state AS team_state, league, division FROM raw_teams WHERE team_id = 'TEAM1'
) AS featured ON true
