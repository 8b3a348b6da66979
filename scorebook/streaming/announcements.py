"""Streaming job that announces each quality start exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.rates import QUALITY_START
from scorebook.functions.text import FULL_NAME, IS_PITCHER
from scorebook.operators.frames import materialize
from scorebook.operators.joins import balanced_join
from scorebook.operators.sizes import ensure_size_estimate
from scorebook.sinks.batch_tables import AppendTable
from scorebook.sinks.warehouse import MART, Warehouse
from scorebook.sources.schemas import MISSING_LINE_KEY
from scorebook.sources.tables import read_source
from scorebook.streaming.feed import CATCH_UP, TriggerConfig, StreamJob

_START_KEY = ["game_id", "player_id", "game_date"]
_ANNOUNCEMENT_SCHEMA = (
    "game_id string, player_id string, game_date date, full_name string, year int"
)


def announce_quality_starts(
    job: StreamJob, game_stats: DataFrame, players: DataFrame
) -> DataFrame:
    """Append to the mart table ``quality_starts`` the first time a known pitcher's start qualifies.

    Later corrections do not retract it. A start can be redelivered at any time, so stateful deduplication would need
    unbounded state. Each micro-batch is instead anti-joined against the table's existing rows for the same dates.
    """
    sink = AppendTable(job.warehouse, MART, "quality_starts", _ANNOUNCEMENT_SCHEMA)
    pitchers = ensure_size_estimate(
        players.where(IS_PITCHER)
        .groupBy("player_id")
        .agg(F.expr(f"min({FULL_NAME}) AS full_name"))
    )
    quality_starts = game_stats.where(f"{QUALITY_START} AND NOT {MISSING_LINE_KEY}")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in sink.applied:
            return
        starts = materialize(batch_df.distinct())
        new_starts = starts.join(
            _filter_to_batch_date_range(sink, starts), _START_KEY, "left_anti"
        )
        enriched_df = balanced_join(
            new_starts, pitchers, ["player_id"], left_keys_from=starts
        )
        sink.append(batch_id, enriched_df.hint("rebalance", "year"))

    job.run(
        quality_starts.select(*_START_KEY, F.year("game_date").alias("year")),
        process_batch,
    )
    return sink.read().drop("year")


def stream_quality_starts(
    spark: SparkSession,
    source_dir: str,
    *,
    target: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Stream the box-score feed and return all announced quality starts (6+ innings, at most 3 earned runs)."""
    job = StreamJob(Warehouse(spark, target), "quality_starts", pace)
    game_stats = job.read(
        source_dir, "raw_game_stats", [*_START_KEY, "innings_pitched", "earned_runs"]
    )
    return announce_quality_starts(
        job, game_stats, read_source(spark, source_dir, "raw_players")
    )


def _filter_to_batch_date_range(sink: AppendTable, starts: DataFrame) -> DataFrame:
    """Read the announcements within the batch's date range for each season. Predicate pushdown skips the rest."""
    epoch_day = F.unix_date("game_date")
    bounds = starts.groupBy("year").agg(F.min(epoch_day), F.max(epoch_day)).collect()
    filters = [
        f"game_date BETWEEN date_from_unix_date({lo}) AND date_from_unix_date({hi})"
        for _, lo, hi in bounds
    ]
    return sink.read([row.year for row in bounds]).where(
        " OR ".join(filters) or "false"
    )
