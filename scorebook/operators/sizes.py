"""Query plan inspection: size estimates for broadcast decisions, and whether row order is deterministic.

PySpark has no public API for plans and their statistics, so reading them from the JVM is confined to this module.
"""

import re
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.operators.frames import materialize
from scorebook.session import configured, shuffle_partitions

# Spark sizes tasks by compressed bytes, and box scores are 30 times larger in memory than on disk. These limits give
# about a million rows per task, which can be aggregated or sorted without spilling.
FILE_BYTES_PER_TASK = 8 * 2**20
SHUFFLE_BYTES_PER_TASK = 16 * 2**20

_ORDER_PRESERVING_NODES = {
    "Relation",
    "Range",
    "Filter",
    "Project",
    "Generate",
    "Union",
}


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast threshold."""
    return _optimized_plan(df).stats().sizeInBytes() <= _broadcast_threshold(df)


def has_small_input(df: DataFrame) -> bool:
    """Return whether the total input is within the broadcast threshold, and so too small to overload a task."""
    return _bytes_read(df) <= _broadcast_threshold(df)


def scale_tasks_to_input(input_df: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that caps partition sizes, so the task count grows with the input.

    Session settings that already give smaller partitions are preserved. ``input_df`` is the largest input used in the
    block, and must be file-backed.
    """
    spark = input_df.sparkSession
    sql_conf = _settings(input_df)
    initial_partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    num_partitions = int(
        spark.conf.get(initial_partitions_key, None) or shuffle_partitions(spark)
    )
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    advisory_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            spark.conf.get(advisory_size_key, "64m")
        )
    )
    overrides = {
        "spark.sql.files.maxPartitionBytes": min(
            sql_conf.filesMaxPartitionBytes(), FILE_BYTES_PER_TASK
        ),
        advisory_size_key: min(advisory_bytes, SHUFFLE_BYTES_PER_TASK),
        initial_partitions_key: max(
            num_partitions, _bytes_read(input_df) // FILE_BYTES_PER_TASK
        ),
    }
    return configured(spark, {key: str(value) for key, value in overrides.items()})


def file_count(df: DataFrame) -> int:
    """Return the number of input files."""
    return len(df._jdf.inputFiles())


def ensure_size_estimate(df: DataFrame) -> DataFrame:
    """Ensure that a DataFrame expected to be small has a usable size estimate.

    Spark estimates a filter or an aggregate at about the size of its input. Unless that estimate is already within the
    broadcast threshold, the DataFrame is materialized so that the downstream join is planned with its actual size.
    """
    return df if fits_broadcast(df) else materialize(df)


def row_position(df: DataFrame) -> Column:
    """Return a number for salting identical rows that is stable across task retries.

    This is the row's position if the DataFrame is read directly from files. After a shuffle, only the partition ID is
    deterministic.
    """
    plan_nodes = set(
        re.findall(r"^\W*(\w+)", _optimized_plan(df).treeString(), re.MULTILINE)
    )
    return (
        F.monotonically_increasing_id()
        if plan_nodes <= _ORDER_PRESERVING_NODES
        else F.spark_partition_id()
    )


def _optimized_plan(df: DataFrame):
    return df._jdf.queryExecution().optimizedPlan()


def _bytes_read(df: DataFrame) -> int:
    leaves = _optimized_plan(df).collectLeaves()
    return sum(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )


def _settings(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()


def _broadcast_threshold(df: DataFrame) -> int:
    return _settings(df).autoBroadcastJoinThreshold()
