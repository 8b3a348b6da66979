"""Maintain live season totals per player from a feed that contains duplicate and corrected lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.incremental.latest_delivery import LINE_KEY, with_latest_load
from scorebook.models.totals import total_type
from scorebook.operators.frames import materialize, union_all
from scorebook.operators.key_filters import split_duplicate_candidates
from scorebook.operators.sizes import scale_tasks_to_input
from scorebook.sinks.batch_tables import BucketTable
from scorebook.sinks.warehouse import MART, Warehouse
from scorebook.sources.schemas import COLUMNS, MISSING_LINE_KEY, to_ddl
from scorebook.streaming.feed import (
    BUCKETS_PER_SEASON,
    CATCH_UP,
    TriggerConfig,
    StreamJob,
)
from scorebook.streaming.line_history import LineHistory

_STATS = ("at_bats", "hits", "home_runs", "earned_runs", "innings_pitched")
_TOTAL_TYPES = {name: total_type(name) for name in ("game_lines", *_STATS)}


def maintain_season_totals(
    job: StreamJob, lines_df: DataFrame, buckets: int = BUCKETS_PER_SEASON
) -> DataFrame:
    """Maintain the ``live_season_totals`` mart table, which sums the distinct lines from each key's latest load.

    A correction may arrive a year late, so no watermark could safely evict a line. The line history is therefore stored
    in a table instead of in executor state. Each batch looks up its games there and upserts the resulting deltas into
    the buckets of the affected players.
    """
    history = LineHistory(job.warehouse)
    schema = f"player_id string, year int, {to_ddl(_TOTAL_TYPES)}"
    totals_table = BucketTable(
        job.warehouse, MART, "live_season_totals", schema, "player_id", buckets
    )

    def upsert_totals(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in totals_table.applied:
            return
        games_df = history.record(batch_id, batch_df)
        game_lines_df = history.games_of(batch_id, games_df)
        with scale_tasks_to_input(game_lines_df):
            deltas_df = _sum_by_player_season(_differences(game_lines_df))
            totals_table.merge(
                batch_id,
                deltas_df,
                lambda df: _sum_by_player_season(df).where("game_lines > 0"),
            )

    job.run(lines_df.where(f"NOT {MISSING_LINE_KEY}"), upsert_totals)
    return totals_table.read()


def stream_player_season_totals(
    spark: SparkSession,
    source_dir: str,
    *,
    target: str | None = None,
    pace: TriggerConfig = CATCH_UP,
    buckets: int = BUCKETS_PER_SEASON,
) -> DataFrame:
    """Stream the box-score feed and return totals for each player and year with at least one current line."""
    job = StreamJob(Warehouse(spark, target), "season_totals", pace)
    return maintain_season_totals(job, job.read(source_dir, "raw_game_stats"), buckets)


def _differences(game_lines_df: DataFrame) -> DataFrame:
    """Return deltas that add the stats of newly current lines and retract those of superseded lines."""
    # Nearly every line has a unique key. Only the duplicate candidates are shuffled and compared on all columns.
    unique_df, candidates_df = split_duplicate_candidates(game_lines_df, LINE_KEY)
    deduplicated_df = candidates_df.groupBy(*COLUMNS["raw_game_stats"], "year").agg(
        F.expr("any(was_known) AS was_known")
    )
    previous_latest_load = F.expr(
        "max(loaded_at) FILTER (WHERE was_known) AS newest_known"
    )
    with_latest_df = with_latest_load(
        materialize(deduplicated_df), previous_latest_load
    )
    is_current = "newest IS NULL OR loaded_at = newest"
    was_current = "was_known AND (newest IS NULL OR loaded_at <=> newest_known)"
    change = F.expr(f"int({is_current}) - int({was_current})")
    signed_stats = (f"if(change > 0, {name}, -{name}) AS {name}" for name in _STATS)
    changed_df = (
        union_all([unique_df, with_latest_df])
        .withColumn("change", change)
        .where("change != 0")
    )
    return changed_df.selectExpr(
        "player_id", "year", "change AS game_lines", *signed_stats
    )


def _sum_by_player_season(df: DataFrame) -> DataFrame:
    sum_exprs = (
        F.expr(f"CAST(coalesce(sum({name}), 0) AS {dtype}) AS {name}")
        for name, dtype in _TOTAL_TYPES.items()
    )
    return df.groupBy("player_id", "year").agg(*sum_exprs)
