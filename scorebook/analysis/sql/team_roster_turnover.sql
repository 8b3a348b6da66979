WITH present AS (
    SELECT team_id, player_id, year, max(coalesce(salary, 0)) AS pay FROM raw_salaries
    WHERE team_id IS NOT NULL AND player_id IS NOT NULL AND year <= 2024 GROUP BY ALL
),
past AS (SELECT team_id, player_id, year + 1 AS year, pay AS past_pay FROM present WHERE present.year < 2024)
SELECT team_id, year, count(pay + past_pay) AS kept, count(pay) - kept AS signed, count(past_pay) - kept AS lost,
       coalesce(sum(pay - past_pay), 0)::BIGINT AS kept_pay_change,
       coalesce(sum(pay) FILTER (past_pay IS NULL), 0)::BIGINT AS signed_pay,
       coalesce(sum(past_pay) FILTER (pay IS NULL), 0)::BIGINT AS lost_pay,
       (coalesce(sum(pay), 0) - coalesce(sum(past_pay), 0))::BIGINT AS payroll_change,
       kept / nullif(count(past_pay), 0) AS kept_share
FROM present FULL JOIN past USING (team_id, player_id, year)
GROUP BY team_id, year
