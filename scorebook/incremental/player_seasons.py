"""Maintain player-season totals incrementally, without reprocessing earlier loads."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions import rates
from scorebook.functions.dates import moment
from scorebook.incremental.loads import IngestionLog
from scorebook.models.totals import as_total, total_name, total_type
from scorebook.sinks.batch_tables import SeasonTable
from scorebook.sinks.warehouse import MART, Warehouse

LOAD_CUTOFFS = (datetime(2024, 1, 1), datetime(2024, 7, 1))

_STAT_COLUMNS = ("at_bats", "hits", "home_runs", "earned_runs", "innings_pitched")
_TOTALS_SCHEMA = f"""
    player_id string, year int, game_lines bigint,
    {", ".join(f"{total_name(stat)} {total_type(stat)}" for stat in _STAT_COLUMNS)},
    season_era bigint, last_load int
"""


def open_totals_table(warehouse: Warehouse) -> SeasonTable:
    """Open the totals table, which has one row per player id and game year. Either key column may be null."""
    return SeasonTable(warehouse, MART, "player_season_totals", _TOTALS_SCHEMA)


def merge_load(
    totals_table: SeasonTable,
    load_id: int,
    load_df: DataFrame,
    cutoffs: Sequence[datetime],
) -> None:
    """Merge a load into the totals, rewriting only the affected seasons. Already applied load ids are skipped."""
    load_period_expr = " + ".join(
        ["1", *(f"int(loaded_at >= {moment(cutoff)})" for cutoff in cutoffs)]
    )
    increments_df = load_df.selectExpr(
        "player_id",
        "year(game_date) AS year",
        "1L AS game_lines",
        *(f"{stat} AS {total_name(stat)}" for stat in _STAT_COLUMNS),
        f"{load_period_expr} AS last_load",
    )
    totals_table.merge(load_id, _aggregate_totals(increments_df), _aggregate_totals)


def player_seasons_incremental_merge(
    spark: SparkSession,
    source_dir: str,
    *,
    cutoffs: Sequence[datetime] = LOAD_CUTOFFS,
    target: str | None = None,
) -> DataFrame:
    """Incrementally merge unprocessed files and return the totals with the last load that updated each row.

    Load n holds the rows with ``loaded_at`` before the n-th cutoff, regardless of file arrival time, and the last load
    holds the rest. The final load is submitted twice to simulate at-least-once delivery; the replay is a no-op.
    """
    warehouse = Warehouse(spark, target)
    totals_table = open_totals_table(warehouse)
    for batch in IngestionLog(
        warehouse, "player_seasons", source_dir, "raw_game_stats"
    ).pending(lambda _: cutoffs):
        loads = list(batch.loads.items())
        for load_id, load_df in loads + loads[-1:]:
            merge_load(totals_table, load_id, load_df, cutoffs)
    return totals_table.read()


def _aggregate_totals(rows: DataFrame) -> DataFrame:
    totals_df = rows.groupBy("player_id", "year").agg(
        F.sum("game_lines").alias("game_lines"),
        *(F.expr(as_total(stat, f"sum({total_name(stat)})")) for stat in _STAT_COLUMNS),
        F.max("last_load").alias("last_load"),
    )
    era_expr = rates.over_nine_innings("total_earned_runs", "total_innings_pitched")
    return totals_df.withColumn("season_era", F.expr(era_expr))
