"""Helpers for combining DataFrames and avoiding recomputation when several branches of a job share one."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.session import run_concurrently
from scorebook.sinks.folders import scratch_folder


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda acc, frame: acc.unionByName(frame, allowMissingColumns=True), frames
    )


def greatest_per_key(
    frame: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return one row per key with the maximum tuple of the ``order_by`` columns. Nulls sort lowest.

    This uses an aggregation rather than a window, so a hot key is reduced to one row per task before the shuffle.
    ``extra_aggs`` are additional aggregates computed over all rows for the key.
    """
    grouped = frame.groupBy(*keys).agg(
        F.max(F.struct(*order_by)).alias("greatest"), *extra_aggs
    )
    return grouped.select(
        *("greatest.*" if name == "greatest" else name for name in grouped.columns)
    )


def enable_shuffle_reuse(aggregated: DataFrame) -> DataFrame:
    """Let all consumers of an aggregation within one query share its scan and shuffle.

    Spark reuses a shuffle only between identical subplans. By default it prunes each consumer's copy differently and
    scans the large input once per consumer. This no-op projection blocks column pruning and predicate pushdown.
    """
    return aggregated.selectExpr("inline(array(struct(*)))")


def materialize(frame: DataFrame, lasting: bool = False) -> DataFrame:
    """Write a DataFrame to the shared scratch directory as Parquet and read it back.

    The result survives executor loss and has size statistics, which joins use to decide whether to broadcast.
    If ``lasting`` is true, the result outlives the innermost ``short_lived_scratch`` block.
    """
    path = scratch_folder(frame.sparkSession, lasting)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize_each(
    spark: SparkSession, frames: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Materialize several named DataFrames concurrently."""
    return dict(
        zip(frames, run_concurrently(spark, materialize, frames.values()), strict=True)
    )


def materialize_with_row_ids(frame: DataFrame, id_col: str) -> DataFrame:
    """Materialize a DataFrame with unique row IDs. Iterative jobs join much faster on these than on string keys."""
    return materialize(frame.withColumn(id_col, F.monotonically_increasing_id()))


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a block. Lineage is preserved, so lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
