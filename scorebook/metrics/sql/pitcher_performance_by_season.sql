SELECT season_date, coalesce(sum(total_wins), 0)::BIGINT AS total_wins,
       coalesce(sum(total_saves), 0)::BIGINT AS total_saves,
       coalesce(sum(total_strikeouts_pitched), 0)::BIGINT AS total_strikeouts_pitched,
       avg(season_era) AS average_era, coalesce(sum(total_wins), 0) / nullif(sum(total_losses), 0) AS win_loss_ratio
FROM {player_performance_analysis} GROUP BY ALL
