"""Track daily load metrics for the box-score feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.operators.frames import greatest_per_key
from scorebook.sinks.batch_tables import SeasonTable
from scorebook.sinks.warehouse import AUDIT, Warehouse
from scorebook.sources.schemas import MISSING_LINE_KEY, to_ddl
from scorebook.streaming.feed import CATCH_UP, TriggerConfig, StreamJob

LATE_AFTER_DAYS = 2
# The state has only one row per day, so a few partitions suffice regardless of the cluster's shuffle parallelism.
STATE_PARTITIONS = 4

_METRIC_TYPES = {
    "game_lines": "bigint",
    "late_lines": "bigint",
    "missing_key_lines": "bigint",
    "max_delay_days": "int",
}


def monitor_loads(job: StreamJob, lines_df: DataFrame) -> DataFrame:
    """Maintain the ``daily_loads`` audit table: total, late and missing-key lines and maximum delay per load date.

    The state is one row per day, so no watermark is needed and a day's metrics are updated however late a file arrives.
    """
    table = SeasonTable(
        job.warehouse,
        AUDIT,
        "daily_loads",
        f"load_date date, {to_ddl(_METRIC_TYPES)}, year int",
    )
    load_date = F.col("loaded_at").cast("date")
    delay_days = F.datediff(load_date, "game_date")
    daily_metrics_df = lines_df.groupBy(load_date.alias("load_date")).agg(
        F.count("*").alias("game_lines"),
        F.count_if(delay_days > LATE_AFTER_DAYS).alias("late_lines"),
        F.count_if(F.expr(MISSING_LINE_KEY)).alias("missing_key_lines"),
        F.max(delay_days).alias("max_delay_days"),
    )

    def upsert_metrics(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in table.applied:
            # The metrics are already written, but Spark commits a batch's state only if the batch is executed.
            batch_df.write.format("noop").mode("append").save()
            return
        # A day's line count only increases, so the row with the highest count is the latest.
        updates_df = batch_df.withColumn("year", F.year("load_date"))
        table.merge(
            batch_id,
            updates_df,
            lambda df: greatest_per_key(df, ["year", "load_date"], list(_METRIC_TYPES)),
        )

    job.run(
        daily_metrics_df,
        upsert_metrics,
        output_mode="update",
        settings={"spark.sql.shuffle.partitions": str(STATE_PARTITIONS)},
    )
    return table.read().drop("year")


def stream_load_monitor(
    spark: SparkSession,
    source_dir: str,
    *,
    target: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Stream the box-score feed and return metrics for each UTC day on which lines were loaded."""
    job = StreamJob(Warehouse(spark, target), "load_monitor", pace)
    lines_df = job.read(
        source_dir, "raw_game_stats", ["game_id", "player_id", "game_date", "loaded_at"]
    )
    return monitor_loads(job, lines_df)
