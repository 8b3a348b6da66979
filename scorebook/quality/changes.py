"""Diffs between two versions of the marts: before and after a set of loads, or production versus development."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.dates import moment
from scorebook.models.registry import ModelFrames
from scorebook.operators.differences import find_changed_keys
from scorebook.operators.frames import union_all
from scorebook.sinks.warehouse import AUDIT, MART, Warehouse
from scorebook.sources.schemas import RAW_TABLES
from scorebook.sources.tables import read_sources

# The marts that can be compared, mapped to the key columns that define their intended grain.
GRAINS = {
    "fct_player_salaries": ("player_id", "year"),
    "player_performance_analysis": ("player_id", "year"),
    "dim_roster": ("player_id",),
}


def diff_marts(
    before: Mapping[str, DataFrame],
    after: Mapping[str, DataFrame],
    models: Sequence[str] = tuple(GRAINS),
) -> DataFrame:
    """Return the changed keys of each mart, tagged with its ``model_name``. Roster keys have no year."""
    return union_all(
        find_changed_keys(before[name], after[name], GRAINS[name]).select(
            F.lit(name).alias("model_name"), "*"
        )
        for name in models
    )


def compare_warehouses(
    before: Warehouse, after: Warehouse, models: Sequence[str] = tuple(GRAINS)
) -> DataFrame:
    """Diff the marts of two builds, to validate a development build before promoting it to production."""
    old_marts, new_marts = (
        {name: warehouse.reopen(MART, name) for name in models}
        for warehouse in (before, after)
    )
    return diff_marts(old_marts, new_marts, models)


def mart_changes_since_load(
    spark: SparkSession,
    source_dir: str,
    *,
    loaded_from: datetime = datetime(2024, 7, 1),
    target: str | None = None,
) -> DataFrame:
    """List the players, contracts and player-seasons added or changed by loads at or after ``loaded_from``.

    Consumers who read the marts at that time can use the result to identify stale figures. Overwrites the audit
    table ``mart_changes``.
    """
    previous = ModelFrames(spark, source_dir)
    current = ModelFrames(spark, source_dir)
    for table, source_df in zip(
        RAW_TABLES, read_sources(spark, source_dir, *RAW_TABLES), strict=True
    ):
        previous[table] = source_df.where(f"loaded_at < {moment(loaded_from)}")
        current[table] = source_df
    return Warehouse(spark, target).replace_table(
        AUDIT, "mart_changes", diff_marts(previous, current)
    )
