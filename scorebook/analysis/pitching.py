"""Unrounded season rate stats and rolling pitching metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorebook.analysis.common import (
    PLAYER_SEASON_KEY,
    dated_lines,
    get_pitcher_ids,
    season_sums,
)
from scorebook.functions.aggregates import sum_or_zero
from scorebook.functions.rates import INNINGS_IN_THIRDS, innings_to_outs, safe_divide
from scorebook.models.totals import INNINGS_TOTAL_TYPE
from scorebook.sources.tables import read_source, read_sources

OUTS_PER_GAME = 27
RECENT_OUTINGS = 5


def season_rates_precise(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute unrounded rate stats per player-season, interpreting fractional innings as thirds.

    Null stats, including innings, count as 0, so runs allowed in unrecorded innings are included. Lines whose innings
    are negative or not in thirds are excluded from the pitching stats only.
    """
    has_valid_innings = f"(innings_pitched >= 0 AND {INNINGS_IN_THIRDS}) IS NOT FALSE"
    pitching_exprs = {
        "outs": innings_to_outs("innings_pitched"),
        "earned": "earned_runs",
        "let_on_base": "coalesce(hits_allowed, 0) + coalesce(walks_allowed, 0)",
        "struck_out": "strikeouts_pitched",
    }
    lines = read_source(spark, source_dir, "raw_game_stats").withColumns(
        {
            name: F.expr(f"if({has_valid_innings}, {stat_expr}, 0)")
            for name, stat_expr in pitching_exprs.items()
        }
    )
    return season_sums(lines, ["at_bats", "hits", "walks", *pitching_exprs]).selectExpr(
        *PLAYER_SEASON_KEY,
        f"{safe_divide('hits', 'at_bats')} AS batting_average",
        f"{safe_divide('hits + walks', 'at_bats + walks')} AS on_base_percentage",
        "outs",
        f"{safe_divide(f'{OUTS_PER_GAME}D * earned', 'outs')} AS era",
        f"{safe_divide('3D * let_on_base', 'outs')} AS whip",
        f"{safe_divide(f'{OUTS_PER_GAME}D * struck_out', 'outs')} AS k_per_9",
    )


def pitcher_season_to_date_form(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return season-to-date stats, ERA over the last five outings and rest days per registered pitcher and day pitched.

    Innings are summed as plain decimals. Lines are aggregated by day first, so each window partition holds at most a
    year of daily rows.
    """
    lines, players = read_sources(spark, source_dir, "raw_game_stats", "raw_players")
    pitching_days = (
        dated_lines(lines)
        .where("innings_pitched > 0")
        .groupBy(*PLAYER_SEASON_KEY, "game_date")
        .agg(F.sum("innings_pitched").alias("innings"), sum_or_zero("earned_runs"))
        .join(get_pitcher_ids(players), "player_id")
    )
    season_window = Window.partitionBy(*PLAYER_SEASON_KEY).orderBy("game_date")
    recent_window = season_window.rowsBetween(1 - RECENT_OUTINGS, Window.currentRow)
    era_to_date, era_recent = (
        9.0
        * F.sum("earned_runs").over(window)
        / F.sum("innings").over(window).cast("double")
        for window in (season_window, recent_window)
    )
    return pitching_days.select(
        "player_id",
        "game_date",
        F.sum("innings")
        .over(season_window)
        .cast(INNINGS_TOTAL_TYPE)
        .alias("innings_to_date"),
        era_to_date.alias("era_to_date"),
        era_recent.alias("era_last_5"),
        F.datediff("game_date", F.lag("game_date").over(season_window)).alias(
            "days_since_last"
        ),
    )
