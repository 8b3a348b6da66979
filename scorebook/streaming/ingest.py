"""Validate streaming box-score lines and ingest each exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.aggregates import sum_or_zero
from scorebook.operators.joins import balanced_join, flag_unmatched_keys
from scorebook.operators.sizes import ensure_size_estimate
from scorebook.sinks.batch_tables import AppendTable
from scorebook.sinks.warehouse import AUDIT, LANDING, Warehouse
from scorebook.sources.schemas import COLUMNS, MISSING_LINE_KEY, to_ddl
from scorebook.sources.tables import read_source
from scorebook.streaming.feed import CATCH_UP, TriggerConfig, StreamJob

_LINE_SCHEMA = f"{to_ddl(COLUMNS['raw_game_stats'])}, year int"


def ingest_lines(
    job: StreamJob, lines_df: DataFrame, players_df: DataFrame
) -> DataFrame:
    """Append valid lines to ``game_stats_accepted`` and invalid lines, with their outcome, to ``game_stats_quarantine``.

    A line is quarantined as 'missing_key' if its game, player or date is missing, or otherwise as 'unknown_player' if
    its player is not in ``players_df``. Returns the union of both tables, with an ``outcome`` column.
    """
    accepted_table = AppendTable(
        job.warehouse, LANDING, "game_stats_accepted", _LINE_SCHEMA
    )
    quarantine_table = AppendTable(
        job.warehouse, AUDIT, "game_stats_quarantine", f"{_LINE_SCHEMA}, outcome string"
    )
    player_ids_df = ensure_size_estimate(players_df.select("player_id").distinct())
    outcome = F.when(F.expr(MISSING_LINE_KEY), "missing_key").when(
        F.col("is_unknown"), "unknown_player"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with_year_df = batch_df.withColumn("year", F.year("game_date"))
        if batch_id not in quarantine_table.applied:
            validated_df = flag_unmatched_keys(
                with_year_df, player_ids_df, "player_id", "is_unknown"
            ).withColumn("outcome", outcome)
            quarantine_table.append(
                batch_id,
                validated_df.dropna(subset=["outcome"]).hint("rebalance", "year"),
            )
        # Derive the accepted rows from the committed quarantine batch. Each line then lands in exactly one table, even
        # if the job stopped between the two writes and the players table has changed since.
        rejected_ids_df = (
            quarantine_table.read_batches([batch_id])
            .where("outcome = 'unknown_player'")
            .select("player_id")
            .distinct()
        )
        keyed_df = with_year_df.where(f"NOT {MISSING_LINE_KEY}")
        flagged_df = balanced_join(
            keyed_df,
            ensure_size_estimate(rejected_ids_df.withColumn("refused", F.lit(True))),
            ["player_id"],
            "left",
        )
        accepted_table.append(batch_id, flagged_df.where("refused IS NULL"))

    job.run(lines_df, process_batch)
    return (
        accepted_table.read()
        .withColumn("outcome", F.lit("accepted"))
        .unionByName(quarantine_table.read())
    )


def stream_game_stats_ingest(
    spark: SparkSession,
    source_dir: str,
    *,
    target: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Ingest the box-score feed and return line, hit and home run totals by game year and outcome."""
    job = StreamJob(Warehouse(spark, target), "ingest", pace)
    ingested_df = ingest_lines(
        job,
        job.read(source_dir, "raw_game_stats"),
        read_source(spark, source_dir, "raw_players"),
    )
    return ingested_df.groupBy("year", "outcome").agg(
        F.count("*").alias("game_lines"), sum_or_zero("hits"), sum_or_zero("home_runs")
    )
