WITH lines AS (
    SELECT *, coalesce(innings_pitched, 0) AS innings, innings >= 0 AND innings % 1 IN (0, 0.1, 0.2) AS readable
    FROM {dated_lines}
),
sums AS (
    SELECT player_id, year, coalesce(sum(COLUMNS('^(at_bats|hits|walks)$')), 0) AS '\1',
           coalesce(sum(if(readable, COLUMNS('^(earned_runs|.*_allowed|strikeouts_pitched)$'), 0)), 0) AS '\1',
           sum(if(readable, 3 * floor(innings) + innings % 1 * 10, 0))::BIGINT AS outs
    FROM lines GROUP BY player_id, year
)
SELECT player_id, year, if(at_bats > 0, hits / at_bats, NULL) AS batting_average,
       if(at_bats + walks > 0, (hits + walks) / (at_bats + walks), NULL) AS on_base_percentage, outs,
       27 * earned_runs / nullif(outs, 0) AS era, 3 * (hits_allowed + walks_allowed) / nullif(outs, 0) AS whip,
       27 * strikeouts_pitched / nullif(outs, 0) AS k_per_9
FROM sums
