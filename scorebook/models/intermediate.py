"""Intermediate views. Names in braces are placeholders for upstream models.

Both views aggregate the box scores to player-season grain before joining the players table. A player with duplicate
rows is counted once per row, so totals are multiplied by the row count.

The views use only aggregates and equi-joins, so a downstream filter on a join key is pushed down to every scan.
Adaptive query execution (AQE) splits skewed keys, but only when both sides of a join are shuffled for that join alone.
The rebalance hints ensure this.
"""

from scorebook.functions import rates
from scorebook.functions.text import IS_PITCHER
from scorebook.models.totals import INNINGS_TOTAL_TYPE, as_total, total_name
from scorebook.sources.schemas import BOX_SCORE_STATS

# A window partitioned by pitcher and season would put all of the placeholder player's outings for a year in one task.
# Instead, totals are aggregated separately, joined to the players table and then joined back to the outings. The output
# player_id comes from the totals, which lets Spark push a filter on it through all three joins.
PITCHER_TRENDS = f"""
    WITH outings AS (
        SELECT *, year(game_date) AS season FROM {{stg_game_stats}} WHERE innings_pitched > 0
    ),
    pitchers AS (
        SELECT player_id, full_name FROM {{stg_players}} WHERE {IS_PITCHER} AND player_id IS NOT NULL
    ),
    season_sums AS (
        SELECT player_id, season, sum(innings_pitched) AS innings, sum(earned_runs) AS earned,
               sum(strikeouts_pitched) AS struck_out, count_if({rates.QUALITY_START}) AS quality_starts
        FROM outings GROUP BY player_id, season
    ),
    entries AS (
        SELECT player_id, count(*) AS row_count FROM pitchers GROUP BY player_id
    ),
    weighted_sums AS (
        SELECT /*+ REBALANCE */ season_sums.*, if(season IS NULL, NULL, entries.row_count) AS weight
        FROM season_sums JOIN entries ON season_sums.player_id = entries.player_id
    ),
    pitcher_seasons AS (
        SELECT player_id, season, full_name,
               CAST(weight * innings AS {INNINGS_TOTAL_TYPE}) AS season_innings,
               weight * earned AS season_earned_runs,
               weight * struck_out AS season_strikeouts,
               weight * quality_starts AS season_quality_starts,
               {rates.over_nine_innings("weight * earned", "weight * innings")} AS season_era
        FROM weighted_sums JOIN pitchers USING (player_id)
    )
    SELECT s.player_id, full_name, game_date, innings_pitched, earned_runs, hits_allowed, walks_allowed,
           strikeouts_pitched, win, loss, save,
           {rates.per_inning_times_nine("strikeouts_pitched", "innings_pitched")} AS k_per_9,
           {rates.per_inning_times_nine("walks_allowed", "innings_pitched")} AS bb_per_9,
           {rates.per_inning_times_nine("hits_allowed", "innings_pitched")} AS h_per_9,
           if({rates.QUALITY_START}, 1, 0) AS quality_start,
           {rates.GAME_SCORE} AS game_score,
           season_innings, season_earned_runs, season_strikeouts, season_quality_starts, season_era
    FROM outings AS o JOIN pitcher_seasons AS s ON o.player_id = s.player_id AND o.season <=> s.season
"""

_VALUE_STATS = [
    name
    for name in BOX_SCORE_STATS
    if name not in ("runs", "hits_allowed", "walks_allowed")
]
_COUNT_STATS = [name for name in _VALUE_STATS if name != "innings_pitched"]
_SUMS = {name: f"counts[{index}]" for index, name in enumerate(_COUNT_STATS)} | {
    "innings_pitched": "innings"
}

# Sentinel season for rows with a null game date. It is outside the int range, so it cannot collide with a real year.
_NULL_SEASON_SENTINEL = f"{2**40}L"

_PEER_AVERAGES = {
    "league_avg_batting": "batting_average",
    "league_avg_era": "era",
    "league_avg_home_runs": "total_home_runs",
    "league_avg_rbi": "total_rbi",
    "league_avg_stolen_bases": "total_stolen_bases",
    "league_avg_wins": "total_wins",
    "league_avg_saves": "total_saves",
}

# Weighted sums of season totals. 0.1 is a decimal literal, so the pitcher score is exact until it is rounded.
_PITCHER_SCORE = "3 * total_wins + 2 * total_saves + 0.1 * total_strikeouts_pitched - 2 * total_earned_runs"
_BATTER_SCORE = (
    "4 * total_home_runs + 3 * total_rbi + 2 * total_stolen_bases + total_hits"
)

# Wins for a pitcher, home runs for any other non-null position.
_PRIMARY_STAT = "decode(position, NULL, NULL, 'Pitcher', total_wins, total_home_runs)"


def _relative_to_peers(difference: str, peer_average: str) -> str:
    return rates.round_half_up(f"try_divide({difference}, {peer_average} * 100 + 1)")


# Peer groups are few and large, so their averages are aggregated and joined back rather than computed over a window.
# Seasons with and without a salary are computed separately because AQE cannot split the right side of a left join.
# The three consumers of the sums CTE reuse one scan and shuffle only if their plans are identical, so the counts are
# packed into one array to prevent column pruning, and season is never null so that no join infers a not-null filter.
PLAYER_VALUE = f"""
    WITH sums AS (
        SELECT player_id, coalesce(year(game_date), {_NULL_SEASON_SENTINEL}) AS season, sum(innings_pitched) AS innings,
               array({", ".join(f"sum({name})" for name in _COUNT_STATS)}) AS counts
        FROM {{stg_game_stats}} GROUP BY ALL
    ),
    register AS (
        SELECT player_id, full_name, position, count(*) AS entries FROM {{stg_players}} GROUP BY ALL
    ),
    seasons AS (
        SELECT player_id, full_name, position, season, try_cast(season AS int) AS year,
               {", ".join(as_total(name, f"entries * {_SUMS[name]}") for name in _VALUE_STATS)},
               {rates.batting_average("total_hits", "total_at_bats")} AS batting_average,
               {rates.over_nine_innings("total_earned_runs", "total_innings_pitched")} AS era
        FROM sums JOIN register USING (player_id)
    ),
    peers AS (
        SELECT /*+ REBALANCE */ season, position,
               {", ".join(f"avg(nvl2(year, {column}, NULL)) AS {name}" for name, column in _PEER_AVERAGES.items())}
        FROM seasons GROUP BY ALL
    ),
    pay AS (
        SELECT player_id, bigint(year) AS season, salary, salary_millions FROM {{stg_salaries}}
    ),
    seasons_with_pay AS (
        SELECT seasons.*, salary, salary_millions
        FROM seasons JOIN pay ON seasons.player_id = pay.player_id AND seasons.season = pay.season
        UNION ALL
        SELECT seasons.*, NULL, NULL
        FROM seasons ANTI JOIN (SELECT DISTINCT player_id, season FROM pay) AS paid
            ON seasons.player_id = paid.player_id AND seasons.season = paid.season
    )
    SELECT player_id, full_name, position, year, {", ".join(map(total_name, _VALUE_STATS))}, batting_average, era,
           salary, salary_millions, {", ".join(_PEER_AVERAGES)},
           {_relative_to_peers("batting_average - league_avg_batting", "league_avg_batting")} AS batting_avg_vs_league_pct,
           {_relative_to_peers("league_avg_era - era", "league_avg_era")} AS era_vs_league_pct,
           if({_PRIMARY_STAT} > 0, {rates.round_half_up(f"salary / ({_PRIMARY_STAT} + 1D)")}, NULL) AS cost_per_primary_stat,
           if({IS_PITCHER}, bigint(round({_PITCHER_SCORE})), {_BATTER_SCORE}) AS value_score,
           {rates.round_half_up(rates.safe_divide("value_score", "salary_millions"))} AS value_efficiency
    FROM seasons_with_pay LEFT JOIN peers USING (season, position)
"""
