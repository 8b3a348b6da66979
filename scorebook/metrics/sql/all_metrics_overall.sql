SELECT coalesce(sum(salary), 0)::BIGINT AS total_salary, avg(salary) AS average_salary, max(salary) AS max_salary,
       coalesce(sum(salary), 0) / 1e6 AS total_salary_millions,
       avg(salary) / 1e6 AS average_salary_millions, count(player_salary_id) AS contract_count,
       coalesce(sum(total_home_runs), 0)::BIGINT AS total_home_runs,
       coalesce(sum(total_hits), 0)::BIGINT AS total_hits,
       coalesce(sum(total_runs), 0)::BIGINT AS total_runs,
       coalesce(sum(total_rbi), 0)::BIGINT AS total_rbi,
       coalesce(sum(total_stolen_bases), 0)::BIGINT AS total_stolen_bases,
       coalesce(sum(total_wins), 0)::BIGINT AS total_wins,
       coalesce(sum(total_losses), 0)::BIGINT AS total_losses,
       coalesce(sum(total_saves), 0)::BIGINT AS total_saves,
       coalesce(sum(total_strikeouts_pitched), 0)::BIGINT AS total_strikeouts_pitched,
       coalesce(sum(total_innings_pitched), 0)::DECIMAL(18, 1) AS total_innings_pitched,
       coalesce(sum(total_wins), 0) / nullif(sum(total_losses), 0) AS win_loss_ratio,
       avg(season_batting_average) AS average_batting_average, avg(season_era) AS average_era,
       avg(cost_per_hit) AS salary_per_hit, avg(cost_per_home_run) AS salary_per_home_run,
       avg(cost_per_win) AS salary_per_win
FROM {both_facts}
