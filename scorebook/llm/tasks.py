"""Helpers for running vectorised Python in Spark tasks on size-bounded Arrow slices."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scorebook.llm.ragged import split_by_size, find_run_starts
from scorebook.session import shuffle_partitions
from scorebook.sinks.folders import application_folder, write_bytes

# Intermediate arrays use about 30x the slice size. A text over this limit gets its own slice and is never split.
SLICE_BYTES = 1 << 20
# The JVM and Python hold several copies of each batch, so Spark's 64 MB default costs memory for no benefit.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * SLICE_BYTES

# Task output: one NumPy or Arrow array per column of the declared schema.
Columns = Sequence[np.ndarray | pa.Array]

_contexts_with_package: WeakSet = WeakSet()


def with_text_columns(
    df: DataFrame,
    func: Callable[..., Columns],
    output_schema: str,
    text: Column | None = None,
    others: Sequence[Column] = (),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``output_schema`` by applying ``func`` to a text column (``text`` by default).

    ``func`` receives one Arrow array for the texts and one for each column in ``others``. Only these columns are
    serialised to Python, and there is no shuffle. Output columns replace input columns with the same names.
    """
    _configure_session(df.sparkSession)
    schema = StructType.fromDDL(output_schema)
    arrow_schema = to_arrow_schema(schema)

    def process_batch(*inputs: pa.Array) -> pa.Array:
        results = (
            func(*(values[row_slice] for values in inputs))
            for row_slice in slice_by_bytes(inputs[0], slice_bytes)
        )
        return pa.concat_arrays(
            [
                _to_record_batch(result, arrow_schema).to_struct_array()
                for result in results
            ]
        )

    # Mark the UDF nondeterministic to prevent filter pushdown, which would evaluate it twice.
    udf = F.arrow_udf(process_batch, schema).asNondeterministic()
    struct_col = temp_column_name()
    result_df = df.withColumn(
        struct_col,
        udf((F.col("text") if text is None else text).cast("string"), *others),
    )
    return result_df.withColumns(
        {name: F.col(struct_col)[name] for name in schema.names}
    ).drop(struct_col)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    output_schema: str | StructType,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields column arrays instead of record batches."""
    _configure_session(df.sparkSession)
    schema = (
        StructType.fromDDL(output_schema)
        if isinstance(output_schema, str)
        else output_schema
    )
    arrow_schema = to_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(result, arrow_schema) for result in func(batches)
        ),
        schema,
    )


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    output_schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of a DataFrame with a ``text`` column. It may return any number of rows."""
    return map_batches(
        df,
        lambda batches: map(func, slice_text_batches(batches, slice_bytes)),
        output_schema,
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    output_schema: str,
) -> DataFrame:
    """Repartition by non-null numeric keys and call ``func`` on batches of complete groups and their row offsets.

    This avoids the per-group overhead of ``applyInArrow``. The caller must bound the group size.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending_group = None
        for batch in batches:
            if pending_group is not None:
                batch = pa.concat_batches([pending_group, batch])
            offsets = find_run_starts(*(batch[key].to_numpy() for key in keys))
            pending_group = batch[offsets[-1] :]
            if len(offsets) > 1:
                yield from func(batch[: offsets[-1]], offsets)
        if pending_group is not None:
            yield from func(pending_group, np.array([0, len(pending_group)]))

    # Fix the partition count, because AQE would coalesce partitions that are small but expensive to process.
    partitioned_df = df.repartition(
        shuffle_partitions(df.sparkSession), *keys
    ).sortWithinPartitions(*keys)
    return map_batches(partitioned_df, process_partition, output_schema)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with roughly ``slice_bytes`` bytes of ``text`` each."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"], slice_bytes)
    )


def slice_by_bytes(texts: pa.Array, slice_bytes: int) -> list[slice]:
    """Return consecutive row slices of at most ``slice_bytes`` bytes each, excluding each slice's last text."""
    return split_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), slice_bytes)


def temp_column_name() -> str:
    """Generate a temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid4().hex}"


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _configure_session(spark: SparkSession) -> None:
    """Reduce the Arrow batch size unless it is already configured, and ship this package to the executors."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so it need not be installed there."""
    if spark.sparkContext in _contexts_with_package:
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    zip_path = f"{application_folder(spark)}/{package_dir.name}-{uuid4().hex}.zip"
    write_bytes(spark, zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _contexts_with_package.add(spark.sparkContext)
