SELECT player_id, year, if(game_lines IS NULL, 'paid_not_played', 'played_not_paid') AS gap,
       coalesce(game_lines, 0) AS game_lines, coalesce(total_salary, 0) AS total_salary
FROM {season_sums}
FULL JOIN (SELECT player_id, year, coalesce(sum(salary), 0)::BIGINT AS total_salary FROM raw_salaries GROUP BY ALL)
    USING (player_id, year)
WHERE (game_lines IS NULL OR total_salary IS NULL) AND player_id IS NOT NULL
  AND year IN (SELECT year(game_date) FROM raw_game_stats)
