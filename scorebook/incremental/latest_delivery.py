"""Deduplicate box scores by removing exact duplicates and rows superseded by later corrections."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.operators.frames import materialize
from scorebook.operators.key_filters import sparse_join, split_duplicate_candidates
from scorebook.operators.sizes import scale_tasks_to_input
from scorebook.session import UNSORTED_WRITES, configured, run_concurrently
from scorebook.sinks.batch_tables import Seasons, SeasonTable
from scorebook.sinks.folders import short_lived_scratch
from scorebook.sinks.warehouse import AUDIT, MART, Warehouse
from scorebook.sources.schemas import COLUMNS, to_ddl
from scorebook.sources.tables import read_source

LINE_KEY = ["game_id", "player_id"]
LATEST_TABLE = "game_stats_latest"
DROPPED_TABLE = "game_stats_dropped"

_LATEST_SCHEMA = f"{to_ddl(COLUMNS['raw_game_stats'])}, year int"


def mark_superseded(game_stats_df: DataFrame) -> DataFrame:
    """Return the distinct rows with a ``copies`` count and a ``superseded`` flag.

    A row is superseded by a later load for the same game and player. Rows with a null key column are never superseded.
    """
    # Nearly all keys are unique, so only duplicate candidates are shuffled and compared on every column.
    unique_df, candidates_df = split_duplicate_candidates(game_stats_df, LINE_KEY)
    distinct_df = materialize(
        candidates_df.groupBy(*game_stats_df.columns).agg(F.count("*").alias("copies"))
    )
    flagged_df = with_latest_load(distinct_df).withColumn(
        "superseded", F.expr("(loaded_at < newest) IS TRUE")
    )
    return unique_df.selectExpr("*", "false AS superseded", "1L AS copies").unionByName(
        flagged_df.drop("newest")
    )


def with_latest_load(game_stats_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Add the latest ``loaded_at`` per game and player as ``newest``, plus any ``extra_aggs`` over the same key.

    The added columns are null if all rows for the key arrived in one load, or if either key column is null.
    """
    reloaded_keys_df = (
        game_stats_df.dropna(subset=LINE_KEY)
        .groupBy(*LINE_KEY)
        .agg(
            F.min("loaded_at").alias("oldest"),
            F.max("loaded_at").alias("newest"),
            *extra_aggs,
        )
        .where("oldest < newest")
    )
    return sparse_join(game_stats_df, reloaded_keys_df.drop("oldest"), LINE_KEY, "left")


def publish_latest_lines(
    warehouse: Warehouse, game_stats_df: DataFrame, seasons: Seasons | None = None
) -> DataFrame:
    """Overwrite ``seasons`` (default: all) in the deduplicated and audit tables, and return the deduplicated table.

    The audit table lists each dropped row once, with the reason and the number of dropped copies. ``game_stats_df``
    must hold all source rows even when overwriting one season, because a correction may move a row between seasons.
    """
    flagged_df = mark_superseded(game_stats_df).selectExpr(
        "*",
        "year(game_date) AS year",
        "if(superseded, 'superseded', 'repeated') AS reason",
        "if(superseded, copies, copies - 1) AS dropped_copies",
    )
    if seasons is not None:
        flagged_df = flagged_df.where(
            F.col("year").isin(*seasons)
            | (F.col("year").isNull() & F.lit(None in seasons))
        )
    latest_table = SeasonTable(warehouse, MART, LATEST_TABLE, _LATEST_SCHEMA)
    audit_table = SeasonTable(
        warehouse,
        AUDIT,
        DROPPED_TABLE,
        f"{_LATEST_SCHEMA}, reason string, dropped_copies bigint",
    )
    outputs = {
        latest_table: flagged_df.where("NOT superseded"),
        audit_table: flagged_df.where("dropped_copies > 0"),
    }

    def write_table(table: SeasonTable) -> None:
        table.replace(len(table.applied), outputs[table], emptied=seasons)

    with configured(warehouse.spark, UNSORTED_WRITES):
        run_concurrently(warehouse.spark, write_table, outputs)
    return latest_table.read()


def game_stats_latest_delivery(
    spark: SparkSession,
    source_dir: str,
    *,
    target: str | None = None,
    seasons: Seasons | None = None,
) -> DataFrame:
    """Publish the distinct rows from the latest load for each game and player, adding the game year.

    If ``seasons`` is given, only those seasons are overwritten and the rest of the target is unchanged.
    """
    game_stats_df = read_source(spark, source_dir, "raw_game_stats")
    with scale_tasks_to_input(game_stats_df), short_lived_scratch(spark):
        return publish_latest_lines(Warehouse(spark, target), game_stats_df, seasons)
