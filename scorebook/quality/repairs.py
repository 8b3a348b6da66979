"""Source data remediation reports: suggested corrections and the impact of applying a fix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.aggregates import sum_or_zero
from scorebook.incremental.latest_delivery import mark_superseded
from scorebook.operators.frames import greatest_per_key, enable_shuffle_reuse
from scorebook.operators.sizes import scale_tasks_to_input
from scorebook.sources.tables import read_source, read_sources

_COMPARED_COLUMNS = (
    "first_name",
    "last_name",
    "position",
    "birth_date",
    "height",
    "weight",
    "throws",
    "bats",
)


def dq_orphan_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each unregistered player id in box scores or salaries, with its row count and a suggested match.

    ``candidates`` counts the registered ids that differ from it only in case and padding. ``suggested_player_id`` is
    set if there is exactly one. If there are none, the player is probably missing from ``raw_players``.
    """
    normalized_id = F.upper(F.trim("player_id"))
    sources = read_sources(
        spark, source_dir, "raw_game_stats", "raw_salaries", "raw_players"
    )
    box_score_ids, salary_ids, player_ids = (
        source_df.select("player_id").dropna() for source_df in sources
    )
    registered_ids = enable_shuffle_reuse(player_ids.distinct())
    row_counts = (
        box_score_ids.union(salary_ids)
        .groupBy("player_id")
        .agg(F.count("*").alias("source_rows"))
    )
    matches = registered_ids.groupBy(normalized_id.alias("tidy_id")).agg(
        F.count("*").alias("found"), F.min("player_id").alias("match")
    )
    return (
        row_counts.join(registered_ids, "player_id", "left_anti")
        .withColumn("tidy_id", normalized_id)
        .join(matches, "tidy_id", "left")
        .selectExpr(
            "player_id",
            "source_rows",
            "coalesce(found, 0) AS candidates",
            "if(found = 1, match, NULL) AS suggested_player_id",
        )
    )


def dq_redelivery_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the player-seasons whose mart totals are inflated by duplicate or superseded rows, and by how much.

    The marts count every delivered row. The ``excess_*`` columns total what ``game_stats_latest_delivery`` drops.
    """
    game_stats_df = read_source(spark, source_dir, "raw_game_stats")
    with scale_tasks_to_input(game_stats_df):
        flagged_df = mark_superseded(game_stats_df)
    excess_df = flagged_df.withColumn(
        "excess", F.expr("if(superseded, copies, copies - 1)")
    ).where("excess > 0")
    return excess_df.groupBy("player_id", F.year("game_date").alias("year")).agg(
        F.sum("excess").alias("excess_lines"),
        *(
            sum_or_zero(f"excess * {stat}", f"excess_{stat}")
            for stat in ("at_bats", "hits", "home_runs")
        ),
    )


def dq_register_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the latest ``raw_players`` and ``player_changes`` records, returning one row per player and mismatched column.

    The roster is built from the former and the position history from the latter, so they disagree for these players.
    """
    players_df, changes_df = read_sources(
        spark, source_dir, "raw_players", "player_changes"
    )
    latest_players = greatest_per_key(
        players_df, ["player_id"], ["loaded_at", *_COMPARED_COLUMNS]
    ).alias("registered")
    latest_changes = greatest_per_key(
        changes_df, ["player_id"], ["changed_at", "change_id", *_COMPARED_COLUMNS]
    ).alias("saved")
    stack_args = ", ".join(
        f"'{name}', string(registered.{name}), string(saved.{name})"
        for name in _COMPARED_COLUMNS
    )
    return (
        latest_players.join(latest_changes, "player_id")
        .selectExpr(
            "player_id",
            f"stack({len(_COMPARED_COLUMNS)}, {stack_args}) AS (column_name, registered_value, saved_value)",
        )
        .where("NOT registered_value <=> saved_value")
    )
