"""Window functions for groups that may be too large for one task.

Rows are bucketed by the ordering value into ranges with roughly equal row counts. A window runs within each bucket,
and a second, small window over the per-bucket aggregates propagates the result across bucket boundaries.
"""

from collections.abc import Sequence
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.operators.frames import enable_shuffle_reuse
from scorebook.operators.joins import balanced_join
from scorebook.operators.sizes import ensure_size_estimate
from scorebook.session import shuffle_partitions

RANGE_COLUMN = "value_range"
MAX_RANGES = 4096


def with_range_buckets(df: DataFrame, order_expr: Column) -> DataFrame:
    """Add ``RANGE_COLUMN``, a bucket index that is non-decreasing in the non-null, numeric ``order_expr``.

    Bucket boundaries are approximate quantiles. They affect how balanced the buckets are, but not the results.
    """
    num_buckets = min(max(shuffle_partitions(df.sparkSession), 2), MAX_RANGES)
    position_df = df.withColumn("_position", order_expr.cast("double"))
    boundaries = position_df.approxQuantile(
        "_position",
        [i / num_buckets for i in range(1, num_buckets)],
        0.25 / num_buckets,
    )
    bucketizer = Bucketizer(
        splits=[-inf, *sorted(set(boundaries or [0.0])), inf],
        inputCol="_position",
        outputCol=RANGE_COLUMN,
    )
    return bucketizer.transform(position_df).select(
        *df.columns, F.col(RANGE_COLUMN).cast("int")
    )


def with_lag(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add ``lag(value_col)`` per key to the output of ``with_range_buckets``.

    Keys and values must be non-null, and the ordering must have no ties.
    """
    return _with_offset_value(df, keys, order_col, value_col, output_col, step=-1)


def with_lead(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add ``lead(value_col)`` per key, with the same requirements as ``with_lag``."""
    return _with_offset_value(df, keys, order_col, value_col, output_col, step=1)


def with_cume_dist(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``cume_dist`` per key: the fraction of the key's rows with a value at or below the current row's.

    Keys and values must be non-null.
    """
    counts_df = with_range_buckets(
        enable_shuffle_reuse(
            df.groupBy(*keys, value_col).agg(F.count("*").alias("_rows"))
        ),
        F.col(value_col),
    )
    key_window = Window.partitionBy(*keys)
    buckets_df = (
        counts_df.groupBy(*keys, RANGE_COLUMN)
        .agg(F.sum("_rows").alias("_size"))
        .withColumn(
            "_below",
            F.sum("_size").over(key_window.orderBy(RANGE_COLUMN)) - F.col("_size"),
        )
        .withColumn("_all", F.sum("_size").over(key_window))
    )
    running_count = F.col("_below") + F.sum("_rows").over(
        Window.partitionBy(*keys, RANGE_COLUMN).orderBy(value_col)
    )
    cume_dist_df = counts_df.join(buckets_df, [*keys, RANGE_COLUMN]).select(
        *keys, value_col, (running_count / F.col("_all")).alias(output_col)
    )
    return balanced_join(
        df, ensure_size_estimate(cume_dist_df), [*keys, value_col]
    ).select(*df.columns, output_col)


def _with_offset_value(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    output_col: str,
    step: int,
) -> DataFrame:
    boundary_value = (
        F.max_by(value_col, order_col) if step < 0 else F.min_by(value_col, order_col)
    )
    boundaries_df = (
        df.groupBy(*keys, RANGE_COLUMN)
        .agg(boundary_value.alias("_across"))
        .withColumn(
            "_across",
            F.lead("_across", step).over(
                Window.partitionBy(*keys).orderBy(RANGE_COLUMN)
            ),
        )
    )
    in_bucket_value = F.lead(value_col, step).over(
        Window.partitionBy(*keys, RANGE_COLUMN).orderBy(order_col)
    )
    return df.join(boundaries_df, [*keys, RANGE_COLUMN]).select(
        *df.columns, F.coalesce(in_bucket_value, "_across").alias(output_col)
    )
