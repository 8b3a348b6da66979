SELECT player_id, year, salary, team_id, change_id FROM {deciding_salary_changes} WHERE NOT is_deleted
UNION ALL
SELECT player_id, year, salary, team_id, NULL
FROM raw_salaries ANTI JOIN {deciding_salary_changes} USING (player_id, year)
WHERE player_id IS NOT NULL AND year IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY player_id, year ORDER BY loaded_at DESC, salary DESC NULLS LAST, team_id DESC NULLS LAST
) = 1
