SELECT spine.season_date, coalesce(sum(salary), 0)::BIGINT AS cumulative_salary
FROM {spine_years} AS spine JOIN {fct_player_salaries} AS fact ON fact.season_date <= spine.season_date
GROUP BY ALL
