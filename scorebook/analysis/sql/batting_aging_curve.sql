WITH seasons AS (FROM {season_sums} WHERE at_bats >= 30)
SELECT (later.year - born)::INTEGER AS age, count(*) AS pairs,
       avg(earlier.hits / earlier.at_bats) AS batting_before, avg(later.hits / later.at_bats) AS batting_after,
       avg(earlier.home_runs / earlier.at_bats) AS home_run_rate_before,
       avg(later.home_runs / later.at_bats) AS home_run_rate_after
FROM seasons AS earlier JOIN seasons AS later USING (player_id)
JOIN (SELECT player_id, year(max(birth_date)) AS born FROM raw_players GROUP BY ALL) USING (player_id)
WHERE later.year = earlier.year + 1 AND born IS NOT NULL
GROUP BY ALL
