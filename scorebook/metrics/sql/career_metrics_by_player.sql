SELECT player_id, coalesce(sum(salary), 0)::BIGINT AS total_salary, max(salary) AS max_salary,
       coalesce(sum(total_hits), 0)::BIGINT AS total_hits,
       coalesce(sum(total_home_runs), 0)::BIGINT AS total_home_runs,
       coalesce(sum(total_wins), 0)::BIGINT AS total_wins,
       coalesce(sum(total_losses), 0)::BIGINT AS total_losses,
       coalesce(sum(total_wins), 0) / nullif(sum(total_losses), 0) AS win_loss_ratio,
       avg(cost_per_hit) AS salary_per_hit
FROM {both_facts} GROUP BY ALL
