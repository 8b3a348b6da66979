SELECT raw_players.* EXCLUDE (loaded_at), first_name || ' ' || last_name AS full_name,
       coalesce(code, position) AS position_abbreviation
FROM raw_players LEFT JOIN {position_codes} USING (position)
