SELECT season_date, coalesce(sum(total_wins), 0)::BIGINT AS total_wins,
       coalesce(sum(total_losses), 0)::BIGINT AS total_losses,
       coalesce(sum(total_innings_pitched), 0)::DECIMAL(18, 1) AS total_innings_pitched,
       coalesce(sum(total_wins), 0) / nullif(sum(total_losses), 0) AS win_loss_ratio, avg(season_era) AS average_era
FROM {player_performance_analysis} JOIN {dim_roster} USING (player_id) WHERE is_pitcher GROUP BY ALL
