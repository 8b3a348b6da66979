"""Source table readers. Each table is a Parquet file or folder named ``<table>.parquet`` in the source folder."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from scorebook.operators.sizes import file_count
from scorebook.session import run_concurrently
from scorebook.sources.files import file_digests, sample_file_per_schema
from scorebook.sources.schemas import COLUMNS, to_ddl

# Stored types that the Parquet reader converts losslessly to each declared type.
_READABLE_AS = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "timestamp_ntz": {"timestamp"},
}


class SourceSchemaError(ValueError):
    """Raised when a source is missing a declared column or stores it with an incompatible type."""


def source_path(source_dir: str, table: str) -> str:
    """Return the path of a source table."""
    return f"{str(source_dir).rstrip('/')}/{table}.parquet"


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read a source with its declared schema, ignoring extra columns.

    Raises:
        SourceSchemaError: If any file has a missing column or an incompatible type. Without this check, Spark would
            read a missing column as nulls.
    """
    path = source_path(source_dir, table)
    source_df = spark.read.schema(to_ddl(COLUMNS[table])).parquet(path)
    if file_count(source_df) <= 1:
        _check_columns(table, path, spark.read.parquet(path))
    else:
        for file in sample_file_per_schema(spark, path):
            _check_columns(
                table, file, spark.read.option("basePath", path).parquet(file)
            )
    return source_df


def read_sources(spark: SparkSession, source_dir: str, *tables: str) -> list[DataFrame]:
    """Run ``read_source`` for several tables, listing and validating their files concurrently."""
    return run_concurrently(spark, partial(read_source, spark, source_dir), tables)


def get_source_fingerprints(
    spark: SparkSession, source_dir: str, tables: Iterable[str]
) -> dict[str, str]:
    """Return a fingerprint for each given source that changes whenever its files change."""
    return file_digests(
        spark, {table: source_path(source_dir, table) for table in tables}
    )


def _check_columns(table: str, path: str, inferred_df: DataFrame) -> None:
    actual_types = dict(inferred_df.dtypes)
    if inferred_df.sparkSession.conf.get("spark.sql.caseSensitive") == "false":
        actual_types = {
            name.lower(): data_type for name, data_type in actual_types.items()
        }
    errors = [
        (
            f"{name} is {actual_types[name]}, not {expected_type}"
            if name in actual_types
            else f"{name} is missing"
        )
        for name, expected_type in COLUMNS[table].items()
        if actual_types.get(name)
        not in {expected_type, *_READABLE_AS.get(expected_type, ())}
    ]
    if errors:
        raise SourceSchemaError(f"{table}: {'; '.join(errors)} (in {path})")
