SELECT player_id, count(is_line) AS game_lines, count(*) - count(is_line) AS salary_rows,
       coalesce(sum(salary), 0)::BIGINT AS total_salary, max(game_date) AS last_game_date
FROM (
    SELECT player_id, game_date, true AS is_line FROM raw_game_stats
    UNION ALL BY NAME SELECT player_id, salary FROM raw_salaries
) ANTI JOIN raw_players USING (player_id)
WHERE player_id IS NOT NULL GROUP BY ALL
