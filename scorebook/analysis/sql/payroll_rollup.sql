SELECT (4 - bit_count(grouping(year, league, division, team_id)))::INTEGER AS depth, year, league, division, team_id,
       count(*) AS contracts, count(DISTINCT player_id) AS players, coalesce(sum(salary), 0)::BIGINT AS total_salary
FROM raw_salaries LEFT JOIN raw_teams USING (team_id)
GROUP BY ROLLUP (year, league, division, team_id) HAVING count(*) > 0
