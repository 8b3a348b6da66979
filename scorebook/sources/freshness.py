"""Source freshness checks based on the time since each source was last loaded."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.dates import moment
from scorebook.operators.frames import union_all
from scorebook.sources.schemas import RAW_TABLES
from scorebook.sources.tables import read_sources

DEFAULT_CHECK_TIME = datetime(2024, 10, 1, 12)
WARN_AFTER_HOURS = 24.0
ERROR_AFTER_HOURS = 48.0


def source_freshness(
    spark: SparkSession,
    source_dir: str,
    *,
    check_time: datetime = DEFAULT_CHECK_TIME,
    warn_after_hours: float = WARN_AFTER_HOURS,
    error_after_hours: float = ERROR_AFTER_HOURS,
) -> DataFrame:
    """Return one row per source with its latest load time, age in hours and status: 'pass', 'warn' or 'error'.

    An age equal to a threshold does not breach it. An empty source is an error. Staleness is reported rather than
    raised, so one stale source never hides the status of the others.
    """
    if warn_after_hours > error_after_hours:
        raise ValueError("The warning limit must not exceed the error limit.")
    latest_loads = union_all(
        source_df.select(
            F.lit(table).alias("source_table"),
            F.max("loaded_at").alias("max_loaded_at"),
        )
        for table, source_df in zip(
            RAW_TABLES, read_sources(spark, source_dir, *RAW_TABLES), strict=True
        )
    )
    age_seconds = (
        (F.expr(moment(check_time)) - F.col("max_loaded_at"))
        .cast("decimal(20,6)")
        .cast("double")
    )
    age = F.col("age_hours")
    status = (
        F.when(age <= warn_after_hours, "pass")
        .when(age <= error_after_hours, "warn")
        .otherwise("error")
    )
    return latest_loads.withColumn("age_hours", age_seconds / 3600).withColumn(
        "status", status
    )
