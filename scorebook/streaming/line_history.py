"""Indexed history of streamed box-score lines, so that a batch can look up its games without a full scan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.operators.frames import materialize
from scorebook.operators.key_filters import sparse_join
from scorebook.operators.sizes import fits_broadcast, scale_tasks_to_input
from scorebook.sinks.batch_tables import BatchLog
from scorebook.sinks.warehouse import INTERMEDIATE, Warehouse
from scorebook.sources.schemas import COLUMNS, to_ddl


class LineHistory:
    """Stored box-score lines, with an index from each game to the batches and seasons that contain its lines.

    The index has one narrow row for a game's roughly two dozen lines. Compaction follows a binary counter: the n-th
    batch writes a run that merges the runs of the last 2**k batches, where 2**k is the largest power of two dividing n.
    A batch therefore reads at most log2(n) runs, and a row is rewritten at most log2(n) times. Runs are sorted by game,
    so Parquet can skip data outside a batch's game ID range. Only the partitions listed in the index are read for lines.
    """

    def __init__(self, warehouse: Warehouse):
        self._lines = BatchLog(
            warehouse,
            INTERMEDIATE,
            "lines_seen",
            f"{to_ddl(COLUMNS['raw_game_stats'])}, year int",
        )
        self._index = BatchLog(
            warehouse,
            INTERMEDIATE,
            "game_index",
            "game_id string, seen_in bigint, year int",
        )

    def record(self, batch_id: int, lines_df: DataFrame) -> DataFrame:
        """Idempotently store and index a batch, and return its game IDs. Batch IDs start at 0."""
        self._lines.append(batch_id, lines_df.withColumn("year", F.year("game_date")))
        games_df = (
            self._lines.read_batches([batch_id]).select("game_id", "year").distinct()
        )
        runs_to_compact = set(index_runs(batch_id)) - set(index_runs(batch_id + 1))
        if runs_to_compact:
            # The compacted run may contain the whole index, so materialize this batch's games separately.
            games_df = materialize(games_df)
        run_df = self._index.read_batches(runs_to_compact).unionByName(
            games_df.withColumn("seen_in", F.lit(batch_id))
        )
        self._index.append(
            batch_id,
            run_df.hint("rebalance", "year").sortWithinPartitions("year", "game_id"),
        )
        return (
            games_df if runs_to_compact else self._index.read_batches([batch_id])
        ).select("game_id")

    def games_of(self, batch_id: int, games_df: DataFrame | None = None) -> DataFrame:
        """Return all lines seen so far for a recorded batch's games. ``was_known`` flags lines from earlier batches.

        Pass the result of ``record`` as ``games_df`` to avoid rescanning the batch for its game IDs.
        """
        batch_df = self._lines.read_batches([batch_id]).withColumn(
            "was_known", F.lit(False)
        )
        if batch_id == 0:
            return batch_df
        games_df = games_df or batch_df.select("game_id").distinct()
        in_range = F.col("game_id").between(
            *games_df.select(F.min("game_id"), F.max("game_id")).first()
        )
        index_df = self._index.read_batches(index_runs(batch_id)).where(in_range)
        if not fits_broadcast(batch_df.select("game_id")):
            # Force a sort-merge join: stored IDs compress so well that Spark would otherwise broadcast far too many.
            games_df = games_df.hint("merge")
        index_matches_df = materialize(index_df.join(games_df, "game_id", "left_semi"))
        # This collects only one row per partition to read.
        partitions = index_matches_df.select("seen_in", "year").distinct().collect()
        if not partitions:
            return batch_df
        stored_df = self._lines.read_parts(partitions)
        with scale_tasks_to_input(stored_df):
            previous_df = materialize(
                sparse_join(
                    stored_df,
                    index_matches_df.select("game_id").distinct(),
                    ["game_id"],
                )
            )
        return batch_df.unionByName(previous_df.withColumn("was_known", F.lit(True)))


def index_runs(num_batches: int) -> list[int]:
    """Return the IDs of the index runs covering the first ``num_batches`` batches, one per set bit of that count."""
    return [
        (num_batches >> bit << bit) - 1
        for bit in range(num_batches.bit_length())
        if num_batches >> bit & 1
    ]
