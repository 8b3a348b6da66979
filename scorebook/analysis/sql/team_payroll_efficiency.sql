WITH pay AS (
    SELECT team_id, year, coalesce(sum(salary), 0)::BIGINT AS payroll,
           coalesce(sum(salary) FILTER (
               player_id IN (SELECT player_id FROM raw_players WHERE position = 'Pitcher')
           ), 0)::BIGINT AS pitcher_payroll,
           count(DISTINCT player_id) AS players
    FROM raw_salaries GROUP BY team_id, year
),
results AS (
    SELECT team_id, year, coalesce(sum(win), 0)::BIGINT AS wins, coalesce(sum(home_runs), 0)::BIGINT AS home_runs
    FROM (SELECT DISTINCT team_id, year, player_id FROM raw_salaries) LEFT JOIN {season_sums} USING (player_id, year)
    GROUP BY ALL
)
SELECT *, if(payroll > 0 AND wins > 0, payroll / wins, NULL) AS cost_per_win FROM pay JOIN results USING (team_id, year)
