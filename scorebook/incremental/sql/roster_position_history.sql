SELECT player_id, first_name, last_name, position, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY player_id ORDER BY changed_at) AS valid_to, valid_to IS NULL AS is_current
FROM (
    SELECT *, [first_name, last_name, position] AS entry FROM {player_versions}
    QUALIFY entry IS DISTINCT FROM lag(entry) OVER (PARTITION BY player_id ORDER BY changed_at)
)
