"""Track which source files a job has ingested and split new files into loads by ``loaded_at``.

Progress is tracked by file rather than by watermark, because a late-arriving file may contain any ``loaded_at``.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from scorebook.functions.dates import moment
from scorebook.functions.text import quote_literal
from scorebook.sinks.warehouse import AUDIT, Warehouse
from scorebook.sources.files import FILE_COLUMNS, list_files
from scorebook.sources.tables import read_source, source_path


class SourceChangedError(ValueError):
    """A file whose rows a job has taken in was rewritten or removed, so its state no longer fits the source."""


@dataclass(frozen=True)
class FileBatch:
    """A batch of new files discovered in one run.

    Attributes:
        number: Zero-based batch sequence number within the job.
        loads: ``rows`` split in ``loaded_at`` order and keyed by load id. Ids continue from the previous batch.
    """

    number: int
    rows: DataFrame
    loads: dict[int, DataFrame]


class IngestionLog:
    """Tracks each file a job has ingested, and its batch, in the audit table ``<job>_<source>_files``.

    This is a write-ahead log: a batch and its cutoffs are recorded before any rows are applied. After a restart the
    batch splits into the same numbered loads, so a table that applies each load id once gets exactly-once semantics.
    """

    def __init__(self, warehouse: Warehouse, job: str, source_dir: str, source: str):
        self._warehouse = warehouse
        self._name = f"{job}_{source}_files"
        self._source = (source_dir, source)
        self._files = (
            warehouse.reopen(AUDIT, self._name)
            if warehouse.has_table(AUDIT, self._name)
            else None
        )

    @property
    def is_empty(self) -> bool:
        """Whether nothing has been logged yet."""
        return self._files is None

    def pending(
        self, cutoffs_fn: Callable[[DataFrame], Sequence[datetime]]
    ) -> Iterator[FileBatch]:
        """Yield the last logged batch, which may have been interrupted, then a batch of all new files, if any."""
        if not self.is_empty:
            yield self._last_delivery()
        if self.log_new_files(cutoffs_fn):
            yield self._last_delivery()

    def has_new_files(self) -> bool:
        """Return whether the source has unlogged files. Raises SourceChangedError if a logged file has changed."""
        return not self._new_files().isEmpty()

    def log_new_files(
        self, cutoffs_fn: Callable[[DataFrame], Sequence[datetime]] | None = None
    ) -> bool:
        """Log new source files as the next batch and return whether any were found."""
        new_files_df = self._new_files()
        if new_files_df.isEmpty():
            return False
        cutoffs = list(cutoffs_fn(self._rows_of(new_files_df))) if cutoffs_fn else []
        if cutoffs != sorted(cutoffs):
            raise ValueError("Cutoffs must be in ascending order.")
        last_entry = None if self.is_empty else self._last_entry()
        log_df = new_files_df.selectExpr(
            *FILE_COLUMNS,
            f"{last_entry.delivery + 1 if last_entry else 0} AS delivery",
            f"{last_entry.first_load + len(last_entry.cutoffs) + 1 if last_entry else 1} AS first_load",
            f"CAST(array({', '.join(map(moment, cutoffs))}) AS array<timestamp_ntz>) AS cutoffs",
        )
        log_df = log_df if self.is_empty else log_df.unionByName(self._files)
        self._files = self._warehouse.replace_table(
            AUDIT, self._name, log_df.hint("rebalance")
        )
        return True

    def _new_files(self) -> DataFrame:
        source_files_df = list_files(
            self._warehouse.spark, source_path(*self._source)
        ).select(*FILE_COLUMNS)
        if self.is_empty:
            return source_files_df
        if changed_file := self._files.join(
            source_files_df, FILE_COLUMNS, "left_anti"
        ).first():
            raise SourceChangedError(
                f"{changed_file.uri} was rewritten or removed after its rows went into {self._warehouse.target}. "
                "Deliver changes as further files, or start again with an empty target."
            )
        return source_files_df.join(self._files, "uri", "left_anti")

    def _last_entry(self) -> Row:
        return self._files.orderBy(F.desc("delivery")).first()

    def _last_delivery(self) -> FileBatch:
        entry = self._last_entry()
        df = self._rows_of(self._files.where(F.col("delivery") == entry.delivery))
        return FileBatch(
            entry.delivery,
            df,
            dict(enumerate(split_by_cutoffs(df, entry.cutoffs), entry.first_load)),
        )

    def _rows_of(self, files_df: DataFrame) -> DataFrame:
        """Read rows from the given files. Spark prunes files on this metadata filter, so others are not scanned."""
        uris = ", ".join(
            quote_literal(row.uri) for row in files_df.select("uri").collect()
        )
        source_df = read_source(self._warehouse.spark, *self._source)
        return source_df.where(f"_metadata.file_path IN ({uris})").select(
            *source_df.columns
        )


def split_by_cutoffs(feed: DataFrame, cutoffs: Sequence[datetime]) -> list[DataFrame]:
    """Split ``feed`` into half-open ``loaded_at`` ranges at ascending ``cutoffs``. The outer ranges are unbounded."""
    loads = []
    for start, end in pairwise([None, *cutoffs, None]):
        load_df = feed if start is None else feed.where(f"loaded_at >= {moment(start)}")
        loads.append(
            load_df if end is None else load_df.where(f"loaded_at < {moment(end)}")
        )
    return loads


def even_cutoffs(feed: DataFrame, loads: int) -> list[datetime]:
    """Return cutoffs that split ``feed`` into ``loads`` equal time intervals, or an empty list if it has no rows."""
    if loads == 1:
        return []
    min_ts, max_ts = feed.select(F.min("loaded_at"), F.max("loaded_at")).first()
    return (
        []
        if min_ts is None
        else [min_ts + (max_ts - min_ts) / loads * step for step in range(1, loads)]
    )
