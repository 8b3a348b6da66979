"""SCD Type 2 history and point-in-time lookups built from the player change feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorebook.functions.aggregates import sum_or_zero
from scorebook.operators.frames import (
    greatest_per_key,
    materialize,
    enable_shuffle_reuse,
    union_all,
)
from scorebook.operators.ordered import (
    RANGE_COLUMN,
    with_lead,
    with_lag,
    with_range_buckets,
)
from scorebook.sinks.warehouse import MART, Warehouse
from scorebook.sources.tables import read_source, read_sources

_BATTING_STATS = ("at_bats", "hits", "home_runs")


def build_scd2_history(changes_df: DataFrame) -> DataFrame:
    """Build SCD Type 2 history with one row per period in which a player's name and position were unchanged.

    Ties on ``changed_at`` are broken by the highest ``change_id``. ``valid_to`` is exclusive, and null for the
    current period. To handle skew, a player with a large share of all versions is spread across many tasks.
    """
    valid_df = changes_df.dropna(subset=["player_id"]).select(
        "player_id",
        "changed_at",
        "change_id",
        F.struct("first_name", "last_name", "position").alias("entry"),
    )
    bucketed_df = with_range_buckets(
        valid_df, F.expr("bigint(changed_at - TIMESTAMP_NTZ '1970-01-01')")
    )
    versions_df = materialize(
        greatest_per_key(
            bucketed_df,
            ["player_id", "changed_at", RANGE_COLUMN],
            ["change_id", "entry"],
        )
    )
    starts_df = with_lag(
        versions_df, ["player_id"], "changed_at", "entry", "before"
    ).where("NOT entry <=> before")
    periods_df = with_lead(
        enable_shuffle_reuse(starts_df.drop("before")),
        ["player_id"],
        "changed_at",
        "changed_at",
        "valid_to",
    )
    return periods_df.selectExpr(
        "player_id",
        "entry.*",
        "changed_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def aggregate_batting_by_asof_position(
    game_stats_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    """Aggregate batting totals by year and the player's position as of the start of each game day.

    The as-of join is a union followed by a forward fill. Both inputs are first reduced to one row per player and day,
    so window partition size is bounded by the number of days, however many stat rows or versions a player has.
    """
    daily_stats_df = game_stats_df.groupBy(
        "player_id", F.col("game_date").alias("day")
    ).agg(F.count("*").alias("game_lines"), *map(sum_or_zero, _BATTING_STATS))
    # A change made after midnight takes effect for the next day's games.
    effective_date = F.expr("date_add(date(changed_at - INTERVAL 1 MICROSECOND), 1)")
    versions_df = changes_df.dropna(subset=["player_id"]).withColumns(
        {"day": effective_date, "record": F.struct("position")}
    )
    daily_versions_df = greatest_per_key(
        versions_df, ["player_id", "day"], ["changed_at", "change_id", "record"]
    )
    # The window frame includes all rows of the same day. Rows with a null date sort first, so they match no record.
    asof_record = F.last("record", ignorenulls=True).over(
        Window.partitionBy("player_id").orderBy("day")
    )
    return (
        union_all(
            [daily_stats_df, daily_versions_df.select("player_id", "day", "record")]
        )
        .withColumn("record", asof_record)
        .where(F.col("game_lines").isNotNull())
        .groupBy(
            F.year("day").alias("year"),
            "record.position",
            F.col("record").isNotNull().alias("has_record"),
        )
        .agg(*map(sum_or_zero, ("game_lines", *_BATTING_STATS)))
    )


def roster_position_history(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Overwrite the mart table with the SCD Type 2 history of each player's name and position."""
    history_df = build_scd2_history(read_source(spark, source_dir, "player_changes"))
    return Warehouse(spark, target).replace_table(
        MART, "roster_position_history", history_df
    )


def batting_by_position_at_game_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate batting by position as of the game date. ``has_record`` is false if no version was effective yet."""
    game_stats_df, changes_df = read_sources(
        spark, source_dir, "raw_game_stats", "player_changes"
    )
    return aggregate_batting_by_asof_position(game_stats_df, changes_df)
