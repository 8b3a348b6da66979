"""Read source tables as streams and run streaming queries checkpointed in the warehouse."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame

from scorebook.incremental.loads import IngestionLog
from scorebook.session import UNSORTED_WRITES, configured
from scorebook.sinks.folders import TableFolder, is_folder, short_lived_scratch
from scorebook.sinks.warehouse import INTERMEDIATE, Warehouse
from scorebook.sources.tables import read_source, source_path

MAX_FILES_PER_BATCH = 2000
MAX_ROWS_PER_CHUNK = 100_000
# Sized for a few million players. Tune it so that a task rewrites one bucket in a few seconds.
BUCKETS_PER_SEASON = 4


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a streaming query.

    Attributes:
        batches: Process the available files in at least this many batches, if there are enough files, then stop.
        poll_seconds: If set, keep running instead and process new files at this interval.
    """

    batches: int = 3
    poll_seconds: int | None = None

    def __post_init__(self) -> None:
        if self.batches < 1:
            raise ValueError("A stream needs at least one batch.")

    def files_per_batch(self, num_files: int) -> int:
        """Return ``maxFilesPerTrigger``: an even split of the files, minus one if that would give too few batches."""
        if self.poll_seconds is not None:
            return MAX_FILES_PER_BATCH
        batch_size = ceil(num_files / self.batches)
        if batch_size * (self.batches - 1) >= num_files:
            batch_size -= 1
        return min(max(batch_size, 1), MAX_FILES_PER_BATCH)


CATCH_UP = TriggerConfig()


class StreamJob:
    """A named streaming job. Its checkpoint is stored in the target warehouse, alongside the tables it writes."""

    def __init__(self, warehouse: Warehouse, name: str, pace: TriggerConfig = CATCH_UP):
        self.warehouse = warehouse
        self._name = name
        self._pace = pace
        self._home = warehouse.folder(INTERMEDIATE, f"{name}_stream").root

    def read(
        self, source_dir: str, table: str, columns: Sequence[str] = ("*",)
    ) -> DataFrame:
        """Read the selected columns of a source table as a stream, using their declared types.

        A directory is streamed in place, and new files are picked up as they arrive. A single file is treated as an
        immutable archive and split into chunks once, because a file stream cannot read less than one file per batch.

        Raises:
            SourceChangedError: If a file logged at the start of an earlier run has changed, which a stream would miss.
        """
        spark = self.warehouse.spark
        source_df = read_source(spark, source_dir, table).select(*columns)
        IngestionLog(self.warehouse, self._name, source_dir, table).log_new_files()
        input_path = source_path(source_dir, table)
        if not is_folder(spark, input_path):
            input_path = self._cut_up(source_df)
        num_files = len(
            spark.read.schema(source_df.schema).parquet(input_path).inputFiles()
        )
        # By default, a file stream ignores files more than a week older than the newest file it has seen.
        reader = spark.readStream.schema(source_df.schema).option(
            "maxFileAge", "36500d"
        )
        return reader.option(
            "maxFilesPerTrigger", self._pace.files_per_batch(num_files)
        ).parquet(input_path)

    def run(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        *,
        output_mode: str = "append",
        settings: Mapping[str, str] | None = None,
    ) -> None:
        """Call ``process_batch`` with each micro-batch and its ID. The last batch may be replayed after a restart.

        ``settings`` are Spark config overrides scoped to this query, which clones the session when it starts.
        """

        def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_scratch(batch_df.sparkSession):
                process_batch(batch_df, batch_id)

        poll_seconds = self._pace.poll_seconds
        trigger = (
            {"availableNow": True}
            if poll_seconds is None
            else {"processingTime": f"{poll_seconds} seconds"}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch_with_cleanup)
            .trigger(**trigger)
        )
        with configured(
            stream_df.sparkSession, {**UNSORTED_WRITES, **(settings or {})}
        ):
            query = writer.option(
                "checkpointLocation", f"{self._home}/checkpoint"
            ).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _cut_up(self, archive_df: DataFrame) -> str:
        chunks_folder = TableFolder(archive_df.sparkSession, f"{self._home}/archive")
        if existing_path := chunks_folder.latest():
            return existing_path
        return chunks_folder.write(
            archive_df,
            rows_per_file=min(
                ceil(archive_df.count() / self._pace.batches), MAX_ROWS_PER_CHUNK
            ),
        )
