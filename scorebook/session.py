"""Spark session creation, configuration and utilities."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 8

# Keep one writer open per season partition to avoid sorting first. Above this limit, Spark sorts the remaining rows.
UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "20"}

# The JVM does not JIT-compile methods above this bytecode size, so skip whole-stage codegen for stages that exceed it.
COMPILABLE_STAGES = {"spark.sql.codegen.hugeMethodLimit": "8000"}

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a low factor: skew is measured in compressed bytes, and rows that share a key compress better than the rest.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Optimize skewed joins even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when every build-side partition is within this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Box scores compress to a few bytes per row, so even small files are worth splitting across cores.
    "spark.sql.files.openCostInBytes": "512k",
    # A build runs a few hundred distinct stages, and a stream repeats its stages in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Every stream runs in a cloned session. With isolation enabled, each clone would recompile the same stages.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. Master, memory and shuffle partition count are left to the launcher."""
    return (
        SparkSession.builder.appName("scorebook")
        .config(map=SESSION_SETTINGS | (overrides or {}))
        .getOrCreate()
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Call ``job`` on independent items concurrently, so that small jobs do not leave the cluster idle."""
    items = list(items)
    if len(items) == 1:
        return [job(items[0])]
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        # Wrap once per item: every thread needs its own copy of the caller's job group and local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from Python rows. Using Arrow embeds them in the query plan with a known size."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
