SELECT * EXCLUDE (loaded_at), city || ' ' || team_name AS full_team_name,
       CASE league WHEN 'National' THEN 'NL' WHEN 'American' THEN 'AL' ELSE league END AS league_abbreviation
FROM raw_teams
