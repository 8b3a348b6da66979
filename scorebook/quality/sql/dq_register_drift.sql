WITH registered AS (
    SELECT DISTINCT ON (player_id) * EXCLUDE (loaded_at) FROM raw_players
    ORDER BY loaded_at DESC, COLUMNS(* EXCLUDE (player_id, loaded_at)) DESC NULLS LAST
),
saved AS (
    SELECT DISTINCT ON (player_id) * EXCLUDE (change_id, changed_at, loaded_at) FROM player_changes
    ORDER BY changed_at DESC, change_id DESC
)
SELECT *
FROM (SELECT COLUMNS(*)::VARCHAR FROM registered)
     UNPIVOT INCLUDE NULLS (registered_value FOR column_name IN (COLUMNS(* EXCLUDE (player_id))))
JOIN (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM saved)
    UNPIVOT INCLUDE NULLS (saved_value FOR column_name IN (COLUMNS(* EXCLUDE (player_id))))
) USING (player_id, column_name)
WHERE registered_value IS DISTINCT FROM saved_value
