"""Source file metadata. Sources are fingerprinted by file path, size and modification time, without a data scan."""

from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.operators.frames import union_all

FILE_COLUMNS = ["uri", "size", "modified"]


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """Return FILE_COLUMNS and the Spark-readable ``path`` for a file, or for each data file in a folder."""
    return spark.read.load(location, format="binaryFile").selectExpr(
        "_metadata.file_path AS uri",
        "length AS size",
        "unix_micros(modificationTime) AS modified",
        "path",
    )


def file_digests(spark: SparkSession, locations: Mapping[str, str]) -> dict[str, str]:
    """Return a fingerprint for each named location that changes when a file is added, removed or rewritten."""
    digests = union_all(
        list_files(spark, location).select(
            F.lit(name).alias("name"),
            F.count("*").alias("files"),
            F.hex(F.bit_xor(F.xxhash64(*FILE_COLUMNS))).alias("digest"),
        )
        for name, location in locations.items()
    )
    return {
        name: f"{name}: {file_count} files, digest {digest}"
        for name, file_count, digest in digests.collect()
    }


def sample_file_per_schema(spark: SparkSession, folder: str) -> list[str]:
    """Return one file path per distinct Parquet schema in a folder. Footers are read on the executors with PyArrow.

    A file that PyArrow cannot read or access is treated as having a unique schema, so it is returned for Spark to read.
    """

    def get_schema_key(uri: str) -> str:
        try:
            schema = pq.read_schema(uri.replace("s3a://", "s3://", 1))
        except (OSError, pa.ArrowException):
            return uri
        return repr([(field.name, str(field.type)) for field in schema])

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "path": batch["path"],
                    "layout": list(map(get_schema_key, batch["uri"].to_pylist())),
                }
            )

    footers = list_files(spark, folder).mapInArrow(
        read_footers, "path string, layout string"
    )
    return sorted(
        path for _, path in footers.groupBy("layout").agg(F.min("path")).collect()
    )
