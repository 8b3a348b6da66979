"""Null rate drift detection for source columns.

A scorer may stop populating a column that is still in the files. The data tests cover few columns and would miss this.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorebook.operators.frames import union_all
from scorebook.sources.schemas import DELIVERED_COLUMNS, RAW_TABLES
from scorebook.sources.tables import read_sources

WARN_ABOVE_DEVIATIONS = 5.0
MIN_RISE = 0.02


def dq_null_rate_drift(
    spark: SparkSession,
    source_dir: str,
    *,
    warn_above: float = WARN_ABOVE_DEVIATIONS,
    min_rise: float = MIN_RISE,
) -> DataFrame:
    """Compare each source column's null count per load month with the count expected from all prior months.

    ``deviations`` is the excess in standard deviations, assuming independent rows. ``status`` is 'warn' if it exceeds
    ``warn_above`` and the null rate has also risen by at least ``min_rise``. The first threshold filters out noise in
    small months, the second negligible changes in large ones. A source's first month has no baseline and passes.
    """
    sources = read_sources(spark, source_dir, *RAW_TABLES)
    monthly_df = union_all(
        _count_monthly_nulls(table, df)
        for table, df in zip(RAW_TABLES, sources, strict=True)
    )
    return evaluate_drift(monthly_df, warn_above, min_rise)


def evaluate_drift(
    monthly_df: DataFrame,
    warn_above: float = WARN_ABOVE_DEVIATIONS,
    min_rise: float = MIN_RISE,
) -> DataFrame:
    """Add ``expected_nulls``, ``deviations`` and ``status`` to monthly row and null counts per column."""
    column_window = Window.partitionBy("source_table", "column_name").orderBy(
        "load_month"
    )
    prior_months = column_window.rowsBetween(Window.unboundedPreceding, -1)
    row_count = F.col("row_count")
    prior_row_count = F.sum("row_count").over(prior_months)
    baseline_rate = F.sum("null_count").over(prior_months) / prior_row_count
    # Account for sampling error in a baseline built from few rows. Adding 1 keeps a first null from triggering a warning.
    stddev = F.sqrt(
        row_count
        * baseline_rate
        * (1 - baseline_rate)
        * (1 + row_count / prior_row_count)
        + 1
    )
    has_drift = (F.col("deviations") > warn_above) & (
        F.col("null_count") / row_count - baseline_rate >= min_rise
    )
    return (
        monthly_df.withColumn("expected_nulls", row_count * baseline_rate)
        .withColumn(
            "deviations", (F.col("null_count") - F.col("expected_nulls")) / stddev
        )
        .withColumn("status", F.when(has_drift, "warn").otherwise("pass"))
    )


def _count_monthly_nulls(table: str, source_df: DataFrame) -> DataFrame:
    by_month = source_df.groupBy(
        F.trunc(F.col("loaded_at").cast("date"), "month").alias("load_month")
    )
    non_null_counts = (F.count(name).alias(name) for name in DELIVERED_COLUMNS[table])
    counts = by_month.agg(F.count("*").alias("row_count"), *non_null_counts)
    return counts.unpivot(
        ["load_month", "row_count"], None, "column_name", "filled"
    ).selectExpr(
        f"'{table}' AS source_table",
        "column_name",
        "load_month",
        "row_count",
        "row_count - filled AS null_count",
    )
