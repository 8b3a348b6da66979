"""Folders on the cluster's shared storage.

Data is never overwritten. Every write goes to a new folder and is committed only once Spark writes its ``_SUCCESS``
marker there. An interrupted job therefore leaves at most an uncommitted folder that readers ignore.
"""

import json
import logging
import tempfile
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scorebook.session import create_local_df

logger = logging.getLogger(__name__)

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Write kinds: a version replaces a whole table, a revision replaces some partitions, and a batch appends rows.
VERSION = "version"
REVISION = "revision"
BATCH = "batch"
KINDS = (VERSION, REVISION, BATCH)

# Parquet files do not record a partition column's position, and a write with no files has no schema to infer.
_SCHEMA_FILE = "_schema.json"
# Lineage: the versions of the input tables that a write was computed from.
_INPUTS_FILE = "_made_from.json"
# Marks a version that replaces only the partitions it contains.
_PARTIAL_FILE = "_PARTIAL"

# The scratch folders of each active ``short_lived_scratch`` scope, innermost last.
_scratch_scopes: ContextVar[tuple[list[str], ...]] = ContextVar(
    "scratch_of_blocks", default=()
)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``. Only a local session may do without one."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder is None:
        if context.master != "local" and not context.master.startswith("local["):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        folder = tempfile.mkdtemp(prefix="scorebook-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint root."""
    return f"{get_checkpoint_root(spark)}/scorebook-{purpose}-{uuid4().hex}"


def application_folder(spark: SparkSession) -> str:
    """Create a folder under the checkpoint root that is deleted when the application exits."""
    folder = new_temp_path(spark, "scratch")
    file_system, path = _resolve(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def scratch_folder(spark: SparkSession, use_parent_scope: bool = False) -> str:
    """Return a unique path for an intermediate result, inside a new ``application_folder``.

    That folder is deleted early, when the enclosing ``short_lived_scratch`` scope exits. With ``use_parent_scope``,
    it is kept until the parent scope exits instead.
    """
    folder = application_folder(spark)
    scopes = _scratch_scopes.get()
    if len(scopes) > use_parent_scope:
        scopes[-1 - use_parent_scope].append(folder)
    return f"{folder}/rows"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete this scope's scratch folders on exit, so that they do not accumulate in a long-running job."""
    scratch_folders: list[str] = []
    token = _scratch_scopes.set((*_scratch_scopes.get(), scratch_folders))
    try:
        yield
    finally:
        _scratch_scopes.reset(token)
        for folder in scratch_folders:
            file_system, path = _resolve(spark, folder)
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return the path with its scheme and authority, as the catalog requires."""
    file_system, path = _resolve(spark, folder)
    return file_system.makeQualified(path).toString()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, path = _resolve(spark, folder)
    file_system.mkdirs(path)


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, path = _resolve(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read the contents of a small file."""
    file_system, path = _resolve(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes())


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether an existing path is a folder rather than a file."""
    file_system, path = _resolve(spark, location)
    return file_system.getFileStatus(path).isDirectory()


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under a folder that match a glob pattern."""
    file_system, path = _resolve(spark, f"{folder}/{pattern}")
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def partition_name(column: str, value: object) -> str:
    """Return Spark's folder name for a partition. The value is not escaped, so use a number, a plain word or null."""
    return f"{column}={NULL_PARTITION if value is None else value}"


def list_partitions(spark: SparkSession, folder: str, column: str) -> dict[str, str]:
    """Return the paths of the partitions directly under a folder, keyed by partition name."""
    return {
        path.rpartition("/")[2]: path for path in find(spark, folder, f"{column}=*")
    }


class TableFolder:
    """A table's root folder, with one subfolder ``<kind>=<number>-<token>`` per write attempt."""

    def __init__(self, spark: SparkSession, root: str, kind: str = VERSION):
        self.spark = spark
        self.root = root
        self.kind = kind

    def finished(self) -> dict[int, str]:
        """Return the folder of each committed write, keyed by write number in ascending order."""
        markers = find(self.spark, self.root, f"{self.kind}=*/_SUCCESS")
        folders = [marker.removesuffix("/_SUCCESS") for marker in markers]
        return dict(sorted((_parse_write_number(folder), folder) for folder in folders))

    def latest(self) -> str | None:
        """Return the folder of the committed write with the highest number, if any."""
        return next(reversed(self.finished().values()), None)

    def in_force(self) -> dict[int, str]:
        """Return the active writes: all committed writes except those before the latest full version."""
        committed = self.finished()
        if self.kind != VERSION:
            return committed
        partial = {
            path.rpartition("/")[0]
            for path in find(self.spark, self.root, f"{VERSION}=*/{_PARTIAL_FILE}")
        }
        base_version = max(
            (number for number, folder in committed.items() if folder not in partial),
            default=0,
        )
        return {
            number: folder
            for number, folder in committed.items()
            if number >= base_version
        }

    def finished_partitions(self) -> list[str]:
        """Return the partition paths of all active writes, oldest write first."""
        numbers = {folder: number for number, folder in self.in_force().items()}
        matches = (
            (path.rpartition("/")[0], path)
            for path in find(self.spark, self.root, f"{self.kind}=*/*=*")
        )
        return [
            path
            for _, path in sorted(
                (numbers[folder], path) for folder, path in matches if folder in numbers
            )
        ]

    def current_partitions(self) -> dict[str, str]:
        """Return the latest committed path of each partition, keyed by partition name."""
        return {path.rpartition("/")[2]: path for path in self.finished_partitions()}

    def superseded(self) -> list[str]:
        """Return the folders superseded by later writes, including abandoned uncommitted attempts."""
        committed = self.finished()
        complete = set(committed.values())
        latest = max(committed, default=-1)
        attempts = find(self.spark, self.root, f"{self.kind}=*")
        stale = {
            folder
            for folder in attempts
            if folder not in complete and _parse_write_number(folder) <= latest
        }
        active_writes = self.in_force()
        stale.update(
            folder
            for number, folder in committed.items()
            if number not in active_writes
        )
        if self.kind != BATCH:
            stale.update(
                set(self.finished_partitions()).difference(
                    self.current_partitions().values()
                )
            )
        return sorted(stale)

    def write(
        self,
        rows: DataFrame,
        write_number: int | None = None,
        partition_by: Sequence[str] = (),
        required_partitions: Iterable[str] = (),
        rows_per_file: int | None = None,
        *,
        partial: bool = False,
        made_from: Mapping[str, str | None] | None = None,
    ) -> str:
        """Write rows to a new subfolder and return its path. ``write_number`` defaults to the next in sequence.

        The ``required_partitions`` are created even if they are empty. A ``partial`` version leaves the table's other
        partitions active. The ``made_from`` lineage is stored with the data, so both are committed atomically.
        """
        if write_number is None:
            write_number = max(self.finished(), default=0) + 1
        folder = f"{self.root}/{self.kind}={write_number:06d}-{uuid4().hex[:12]}"
        write_bytes(self.spark, f"{folder}/{_SCHEMA_FILE}", rows.schema.json().encode())
        if partial:
            write_bytes(self.spark, f"{folder}/{_PARTIAL_FILE}", b"")
        if made_from:
            write_bytes(
                self.spark,
                f"{folder}/{_INPUTS_FILE}",
                json.dumps(made_from, sort_keys=True).encode(),
            )
        for partition in required_partitions:
            make_folder(self.spark, f"{folder}/{partition}")
        writer = rows.write.mode("append").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        if rows_per_file:
            writer = writer.option("maxRecordsPerFile", rows_per_file)
        writer.partitionBy(*partition_by).parquet(folder)
        logger.info("Wrote %s", folder)
        return folder

    def schema_of(self, folder: str) -> StructType:
        """Return the schema recorded for a write, or infer it from the Parquet files if none was recorded."""
        if not find(self.spark, folder, _SCHEMA_FILE):
            return self.spark.read.parquet(folder).schema
        return StructType.fromJson(
            json.loads(read_bytes(self.spark, f"{folder}/{_SCHEMA_FILE}"))
        )

    def made_from(self, folder: str) -> dict[str, str | None]:
        """Return the input versions recorded for a write, keyed by table; empty if none were recorded."""
        lineage_files = find(self.spark, folder, _INPUTS_FILE)
        return (
            json.loads(read_bytes(self.spark, lineage_files[0]))
            if lineage_files
            else {}
        )

    def read(self, schema: StructType, folders: Collection[str]) -> DataFrame:
        """Read the given write folders, or individual partitions within them."""
        if not folders:
            return create_local_df(self.spark, [], schema.toDDL())
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.root)
            .parquet(*folders)
            .select(*schema.names)
        )


def list_superseded_folders(spark: SparkSession, target: str) -> list[str]:
    """List the folders in a target that no table references. Deletion is left to the operator's retention policy."""
    tables = (
        TableFolder(spark, root, kind)
        for root in find(spark, target, "*/*")
        for kind in KINDS
    )
    return [path for table in tables for path in table.superseded()]


def _parse_write_number(folder: str) -> int:
    return int(folder.rpartition("=")[2].partition("-")[0])


def _resolve(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
