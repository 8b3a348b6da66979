"""Backfill a range of seasons in the published marts after late-arriving data, processing only those seasons.

A season's mart rows depend only on that season's box scores and salaries, and on the player and team tables. The range
filter is therefore pushed down to the box-score and salary scans, and the output matches a full build.
"""

from collections.abc import Mapping
from datetime import MAXYEAR, MINYEAR

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.models.registry import ModelFrames
from scorebook.operators.frames import union_all
from scorebook.plans.build import Build
from scorebook.plans.exports import refresh_reports
from scorebook.session import run_concurrently
from scorebook.sinks.warehouse import MART

# Marts partitioned by season. Marts in the same step are written concurrently, and the next step reads them.
_STEPS = (
    ("fct_player_salaries", "player_performance_analysis"),
    ("pitcher_salary_analysis",),
)
SEASONAL_MARTS = tuple(name for step in _STEPS for name in step)


def backfill_seasons(build: Build, start_year: int, end_year: int) -> DataFrame:
    """Overwrite ``start_year`` through ``end_year`` in the seasonal marts, and refresh their exported reports.

    A year in the range that no longer has rows is emptied. All other partitions, including the null year, keep their
    files, even if later loads would change them. Rerun an interrupted backfill to complete it.

    Returns one row per mart and year, read back from the tables: whether it was ``backfilled``, and its row count,
    salary and hits before and after. A sum is null if the column is missing or has no values.

    Raises:
        FileNotFoundError: If any of the marts is not published. Nothing is overwritten in that case.
    """
    if not MINYEAR <= start_year <= end_year <= MAXYEAR:
        raise ValueError(f"{start_year} through {end_year} is not a range of seasons.")
    warehouse = build.warehouse
    warehouse.require(MART, SEASONAL_MARTS)
    frames = get_models_for_seasons(build, start_year, end_year)
    # These DataFrames keep reading the old files, because files are never overwritten in place.
    before = {name: warehouse.reopen(MART, name) for name in SEASONAL_MARTS}
    after = {}

    def backfill_mart(mart: tuple[str, DataFrame]) -> None:
        name, df = mart
        after[name] = warehouse.replace_seasons(MART, name, df, start_year, end_year)
        frames[name] = after[name].where(F.col("year").between(start_year, end_year))

    for step in _STEPS:
        run_concurrently(
            warehouse.spark, backfill_mart, [(name, frames[name]) for name in step]
        )
    refresh_reports(build, SEASONAL_MARTS)
    return _compare_totals(before, after).select(
        "model_name",
        "year",
        F.coalesce(F.col("year").between(start_year, end_year), F.lit(False)).alias(
            "backfilled"
        ),
        *(
            f"{metric}_{suffix}"
            for metric in ("rows", "salary", "hits")
            for suffix in ("before", "after")
        ),
    )


def get_models_for_seasons(build: Build, start_year: int, end_year: int) -> ModelFrames:
    """Return the models with sources filtered to the given seasons. A date range allows Parquet predicate pushdown."""
    frames = ModelFrames(build.warehouse.spark, build.source_dir, build.settings)
    season_filters = {
        "raw_game_stats": f"game_date BETWEEN make_date({start_year}, 1, 1) AND make_date({end_year}, 12, 31)",
        "raw_salaries": f"year BETWEEN {start_year} AND {end_year}",
    }
    for source, condition in (*build.source_filters.items(), *season_filters.items()):
        frames[source] = frames[source].where(condition)
    return frames


def _compare_totals(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> DataFrame:
    """Return before and after totals per mart and year. Grouping a union matches null years without an outer join."""
    snapshots = {"before": before, "after": after}
    totals_df = union_all(
        _season_totals(name, marts[name], suffix)
        for suffix, marts in snapshots.items()
        for name in marts
    )
    keys = ["model_name", "year"]
    sum_exprs = (
        F.sum(column).alias(column)
        for column in totals_df.columns
        if column not in keys
    )
    return (
        totals_df.groupBy(*keys)
        .agg(*sum_exprs)
        .fillna(0, ["rows_before", "rows_after"])
    )


def _season_totals(model_name: str, df: DataFrame, suffix: str) -> DataFrame:
    aliases = {"salary": f"salary_{suffix}", "total_hits": f"hits_{suffix}"}
    sum_exprs = (
        F.sum(column).alias(alias)
        for column, alias in aliases.items()
        if column in df.columns
    )
    return (
        df.groupBy("year")
        .agg(F.count("*").alias(f"rows_{suffix}"), *sum_exprs)
        .withColumn("model_name", F.lit(model_name))
    )
