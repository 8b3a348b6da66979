SELECT * FROM player_changes WHERE player_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY player_id, changed_at ORDER BY change_id DESC) = 1
