"""Batting analyses: leaderboards, hitting streaks, aging curves and daily totals."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorebook.analysis.common import (
    PLAYER_SEASON_KEY,
    dated_lines,
    season_sums,
    exclude_placeholder_player,
)
from scorebook.functions.aggregates import sum_or_zero
from scorebook.functions.text import FULL_NAME
from scorebook.models.spine import Spine
from scorebook.operators.frames import enable_shuffle_reuse, union_all
from scorebook.settings import DEFAULT_SETTINGS, Settings
from scorebook.sources.tables import read_source, read_sources

LEADER_CATEGORIES = (
    "hits",
    "home_runs",
    "rbi",
    "stolen_bases",
    "win",
    "save",
    "strikeouts_pitched",
)
AGING_MIN_AT_BATS = 30
TRAILING_DAYS = 30


def season_leaderboards(
    spark: SparkSession, source_dir: str, *, places: int = 10
) -> DataFrame:
    """Return each season's leaders in seven categories. Tied players share a rank and are all included.

    Ranks are computed from a small table of player counts per total, to avoid sorting a whole season in one task.
    """
    lines, players = read_sources(spark, source_dir, "raw_game_stats", "raw_players")
    player_seasons = enable_shuffle_reuse(
        season_sums(exclude_placeholder_player(lines), LEADER_CATEGORIES)
    )
    totals = player_seasons.unpivot(
        PLAYER_SEASON_KEY, list(LEADER_CATEGORIES), "category", "total"
    ).where("total > 0")
    cumulative_count = F.sum("count").over(
        Window.partitionBy("year", "category").orderBy(F.desc("total"))
    )
    top_totals = (
        totals.groupBy("year", "category", "total")
        .count()
        .select(
            "year",
            "category",
            "total",
            (cumulative_count - F.col("count") + 1).alias("place"),
        )
        .where(F.col("place") <= places)
    )
    player_names = players.groupBy("player_id").agg(F.expr(f"min({FULL_NAME}) AS name"))
    # Safe to broadcast: at most ``places`` rows per category and calendar year.
    leaders = totals.join(F.broadcast(top_totals), ["year", "category", "total"])
    return leaders.join(player_names, "player_id", "left").selectExpr(
        "year",
        "category",
        "player_id",
        "name AS full_name",
        "total",
        "int(place) AS place",
    )


def hitting_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each player's longest hitting streak per season, in batting days. Ties go to the earliest streak.

    A day without an at bat does not break a streak. Lines are aggregated by day first, so each window partition holds
    at most a year of daily rows.
    """
    batting_days = (
        dated_lines(read_source(spark, source_dir, "raw_game_stats"))
        .where("at_bats > 0")
        .groupBy(*PLAYER_SEASON_KEY, "game_date")
        .agg(F.expr("any(hits > 0) IS TRUE AS had_hit"))
    )
    season_window = Window.partitionBy(*PLAYER_SEASON_KEY)
    streaks = (
        batting_days.withColumn(
            "hitless_so_far",
            F.count_if(~F.col("had_hit")).over(season_window.orderBy("game_date")),
        )
        .where("had_hit")
        .groupBy(*PLAYER_SEASON_KEY, "hitless_so_far")
        .agg(
            F.count("*").alias("streak_days"),
            F.min("game_date").alias("first_date"),
            F.max("game_date").alias("last_date"),
        )
    )
    rank = F.row_number().over(
        season_window.orderBy(F.desc("streak_days"), "first_date")
    )
    return (
        streaks.withColumn("rank", rank)
        .where("rank = 1")
        .drop("hitless_so_far", "rank")
    )


def batting_aging_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare batters' rates across two consecutive seasons of at least 30 at bats, by age in the later season."""
    lines, players = read_sources(spark, source_dir, "raw_game_stats", "raw_players")
    player_seasons = (
        season_sums(lines, ["at_bats", "hits", "home_runs"])
        .where(F.col("at_bats") >= AGING_MIN_AT_BATS)
        .selectExpr(
            *PLAYER_SEASON_KEY,
            "hits / at_bats AS batting",
            "home_runs / at_bats AS home_run_rate",
        )
    )
    previous_season = F.lag(F.struct("year", "batting", "home_run_rate")).over(
        Window.partitionBy("player_id").orderBy("year")
    )
    birth_years = (
        players.groupBy("player_id")
        .agg(F.year(F.max("birth_date")).alias("birth_year"))
        .dropna()
    )
    return (
        player_seasons.withColumn("before", previous_season)
        .where("before.year = year - 1")
        .join(birth_years, "player_id")
        .groupBy(F.expr("year - birth_year AS age"))
        .agg(
            F.count("*").alias("pairs"),
            F.avg("before.batting").alias("batting_before"),
            F.avg("batting").alias("batting_after"),
            F.avg("before.home_run_rate").alias("home_run_rate_before"),
            F.avg("home_run_rate").alias("home_run_rate_after"),
        )
    )


def daily_batting_on_spine(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return daily lines, hits and home runs on the date spine, with trailing 30-day and season-to-date metrics.

    Days without games are zero-filled. Games before the spine starts still count towards the periods that cover them.
    """
    spine = Spine.around(settings.run_date)
    lookback_start = min(
        date(spine.first_day.year, 1, 1),
        spine.first_day - timedelta(days=TRAILING_DAYS),
    )
    lines = read_source(spark, source_dir, "raw_game_stats").where(
        F.col("game_date").between(lookback_start, spine.last_day)
    )
    daily_totals = lines.groupBy("game_date").agg(
        F.count("*").alias("lines"), *map(sum_or_zero, ("hits", "home_runs"))
    )

    # Explode each game day to every date it contributes to. Row count is bounded by the date range, not the input size.
    exploded_totals = daily_totals.withColumn(
        "later_by", F.explode(F.sequence(F.lit(0), F.lit(365)))
    ).selectExpr(
        "date_add(game_date, later_by) AS date_day",
        "if(later_by = 0, lines, 0) AS game_lines",
        "if(later_by = 0, hits, 0) AS hits",
        "if(later_by = 0, home_runs, 0) AS home_runs",
        f"if(later_by < {TRAILING_DAYS}, home_runs, 0) AS home_runs_30d",
        "if(year(date_day) = year(game_date), home_runs, 0) AS home_runs_season_to_date",
    )
    contributions = union_all(
        [spine.days(spark), exploded_totals, _rolling_active_player_counts(lines)]
    )
    on_spine = contributions.where(
        F.col("date_day").between(spine.first_day, spine.last_day)
    )
    return on_spine.groupBy("date_day").agg(
        *map(sum_or_zero, contributions.columns[1:])
    )


def _rolling_active_player_counts(lines: DataFrame) -> DataFrame:
    """Return partial counts that sum by day to ``players_30d``, the exact distinct players in the trailing period.

    A player is active for 30 days from each game, so only the first and last game in each 30-day bucket matter. Each
    bucket's interval is truncated where the player's next one starts, so intervals never overlap and can be counted
    without deduplication.
    """
    buckets = (
        dated_lines(lines)
        .groupBy("player_id", F.floor(F.unix_date("game_date") / TRAILING_DAYS))
        .agg(
            F.min("game_date").alias("first_day"), F.max("game_date").alias("last_game")
        )
    )
    next_start = F.lead("first_day").over(
        Window.partitionBy("player_id").orderBy("first_day")
    )
    last_day = F.date_sub(
        F.least(F.date_add("last_game", TRAILING_DAYS), next_start), 1
    )
    intervals = (
        buckets.select("first_day", last_day.alias("last_day"))
        .groupBy("first_day", "last_day")
        .count()
    )
    return intervals.selectExpr(
        "explode(sequence(first_day, last_day)) AS date_day", "count AS players_30d"
    )
