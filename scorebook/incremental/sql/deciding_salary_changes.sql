SELECT * FROM salary_changes WHERE player_id IS NOT NULL AND year IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY player_id, year ORDER BY changed_at DESC, change_id DESC) = 1
