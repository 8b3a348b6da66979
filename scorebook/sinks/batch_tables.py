"""Tables written in numbered batches by a loader or a stream.

A batch's completed folder serves as both its data and its commit record. Writes are therefore idempotent: a replayed
batch is skipped, and an interrupted batch is rewritten.
"""

from collections.abc import Callable, Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorebook.operators.frames import cached
from scorebook.sinks.folders import (
    BATCH,
    NULL_PARTITION,
    REVISION,
    make_folder,
    partition_name,
    list_partitions,
)
from scorebook.sinks.warehouse import Warehouse

SEASON = "year"
BUCKET = "bucket"

Seasons = Collection[int | None]
# Partition values that identify a subset of a table's partitions.
Partitions = Collection[int | str | None]


class BatchTable:
    """Base class that tracks a table's folder, schema and committed batches."""

    def __init__(
        self, warehouse: Warehouse, layer: str, name: str, schema_ddl: str, kind: str
    ):
        self.spark = warehouse.spark
        self.schema = StructType.fromDDL(schema_ddl)
        self._folder = warehouse.folder(layer, name, kind)
        make_folder(self.spark, self._folder.root)
        self._finished = self._folder.finished()

    @property
    def applied(self) -> Collection[int]:
        """The ids of the committed batches."""
        return self._finished.keys()

    def seasons_in(self, batch_id: int) -> Seasons:
        """Return the seasons that a committed batch wrote to."""
        values = (
            name.partition("=")[2]
            for name in list_partitions(self.spark, self._finished[batch_id], SEASON)
        )
        return [None if value == NULL_PARTITION else int(value) for value in values]


class BatchLog(BatchTable):
    """A job's internal append-only log, partitioned by batch and season. It is not registered in the catalog."""

    def __init__(self, warehouse: Warehouse, layer: str, name: str, schema_ddl: str):
        super().__init__(warehouse, layer, name, schema_ddl, BATCH)

    def append(self, batch_id: int, rows: DataFrame) -> None:
        """Append a batch, unless it is already committed."""
        if batch_id not in self.applied:
            self._finished[batch_id] = self._folder.write(
                rows.to(self.schema), batch_id, [SEASON]
            )

    def read_batches(self, batch_ids: Collection[int]) -> DataFrame:
        """Read the given committed batches."""
        return self._folder.read(
            self.schema, [self._finished[batch_id] for batch_id in batch_ids]
        )

    def read_parts(self, partitions: Iterable[tuple[int, int | None]]) -> DataFrame:
        """Read the given ``(batch_id, season)`` partitions of committed batches."""
        paths = [
            f"{self._finished[batch_id]}/{partition_name(SEASON, season)}"
            for batch_id, season in partitions
        ]
        return self._folder.read(self.schema, paths)


class AppendTable(BatchLog):
    """A catalog table to which each batch is appended exactly once."""

    def __init__(self, warehouse: Warehouse, layer: str, name: str, schema_ddl: str):
        super().__init__(warehouse, layer, name, schema_ddl)
        self._partitions = self._by_name(self._folder.finished_partitions())
        catalog_schema = StructType.fromDDL(f"{schema_ddl}, {BATCH} string")
        self._entry = warehouse.register(
            layer, name, catalog_schema, self._folder.root, [BATCH, SEASON]
        )
        if self._entry.is_new:
            self._entry.add_partitions(self._partitions)
        elif self.applied:
            # Only the latest batch can have been committed without its partitions being registered.
            self._list(max(self.applied))
        else:
            self._entry.keep_partitions([])

    def append(self, batch_id: int, rows: DataFrame) -> None:
        """Append a batch, unless it is already committed, and register its partitions."""
        super().append(batch_id, rows)
        self._list(batch_id)

    def read(self, seasons: Seasons | None = None) -> DataFrame:
        """Read the given seasons, or all seasons by default."""
        if seasons is None:
            return self.read_batches(self.applied)
        suffixes = tuple(f"/{partition_name(SEASON, season)}" for season in seasons)
        return self._folder.read(
            self.schema,
            [path for path in self._partitions.values() if path.endswith(suffixes)],
        )

    def _list(self, batch_id: int) -> None:
        written_partitions = self._by_name(
            list_partitions(self.spark, self._finished[batch_id], SEASON).values()
        )
        self._partitions |= written_partitions
        self._entry.add_partitions(written_partitions)

    @staticmethod
    def _by_name(paths: Collection[str]) -> dict[str, str]:
        return {"/".join(path.split("/")[-2:]): path for path in paths}


class SeasonTable(BatchTable):
    """A table partitioned by season, in which each batch overwrites only the affected partitions.

    A partition's current rows come from the latest batch that wrote it, so batches must arrive in ascending order.
    """

    _partition_column = SEASON

    def __init__(
        self,
        warehouse: Warehouse,
        layer: str,
        name: str,
        schema_ddl: str,
        in_catalog: bool = True,
    ):
        super().__init__(warehouse, layer, name, schema_ddl, REVISION)
        self._current = self._folder.current_partitions()
        self._entry = None
        if in_catalog:
            catalog_schema = self._arranged(self.read([])).schema
            self._entry = warehouse.register(
                layer, name, catalog_schema, self._folder.root, [self._partition_column]
            )
            self._entry.keep_partitions(self._current)
            self._entry.move_partitions(self._current)

    def partitions_of(self, rows: DataFrame) -> Partitions:
        """Return the distinct partition values of ``rows``."""
        return [
            value for (value,) in rows.select(self._partition()).distinct().collect()
        ]

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the current rows of the given partitions, or of all partitions by default."""
        names = self._current if partitions is None else self._names(partitions)
        return self._folder.read(
            self.schema,
            [self._current[name] for name in names if name in self._current],
        )

    def replace(
        self, batch_id: int, rows: DataFrame, emptied: Partitions | None = ()
    ) -> None:
        """Overwrite the partitions present in ``rows``. Truncate any others in ``emptied``, or all others if None."""
        if batch_id in self.applied:
            return
        if batch_id < max(self.applied, default=batch_id):
            raise ValueError(
                f"Batch {batch_id} cannot be applied after batch {max(self.applied)}."
            )
        partitions_to_clear = (
            list(self._current) if emptied is None else self._names(emptied)
        )
        output_df = self._arranged(rows.to(self.schema))
        self._finished[batch_id] = self._folder.write(
            output_df, batch_id, [self._partition_column], partitions_to_clear
        )
        written_partitions = list_partitions(
            self.spark, self._finished[batch_id], self._partition_column
        )
        self._current |= written_partitions
        if self._entry:
            self._entry.move_partitions(written_partitions)

    def merge(
        self,
        batch_id: int,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert a batch of rows that match the table's schema.

        ``merge_fn`` receives the union of the changes and the existing rows of the affected partitions, and returns
        their new contents. Implemented as an aggregation, it needs no join and reduces hot keys before the shuffle.
        """
        if batch_id in self.applied:
            return
        with cached(changes_df.to(self.schema)) as batch_df:
            affected_partitions = self.partitions_of(batch_df)
            self.replace(
                batch_id,
                merge_fn(self.read(affected_partitions).unionByName(batch_df)),
                affected_partitions,
            )

    def _partition(self) -> Column:
        return F.col(SEASON)

    def _arranged(self, rows: DataFrame) -> DataFrame:
        return rows

    def _names(self, partitions: Partitions) -> list[str]:
        return [partition_name(self._partition_column, value) for value in partitions]


class BucketTable(SeasonTable):
    """A SeasonTable whose seasons are hash-bucketed by a key, so that a small batch rewrites only a few buckets.

    Bucket names look like ``2024-3of8``. A non-empty table keeps its original bucket count.
    """

    _partition_column = BUCKET

    def __init__(
        self,
        warehouse: Warehouse,
        layer: str,
        name: str,
        schema_ddl: str,
        key: str,
        buckets: int,
        in_catalog: bool = True,
    ):
        self._key, self._buckets = key, buckets
        super().__init__(warehouse, layer, name, schema_ddl, in_catalog)

    def _partition(self) -> Column:
        num_buckets = next(
            (int(name.rpartition("of")[2]) for name in self._current), self._buckets
        )
        season_expr = f"coalesce(string({SEASON}), 'none')"
        bucket_expr = f"pmod(xxhash64({self._key}), {num_buckets})"
        return F.expr(f"concat({season_expr}, '-', {bucket_expr}, 'of{num_buckets}')")

    def _arranged(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(BUCKET, self._partition()).hint("rebalance", BUCKET)
