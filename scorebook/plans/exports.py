"""Export the saved reports from a single build of the marts, and refresh them when a mart is replaced."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.metrics.definitions import MART_MODELS
from scorebook.metrics.reports import SAVED_REPORTS, get_required_marts, publish_reports
from scorebook.metrics.request import validate_names
from scorebook.models.registry import get_upstream_models
from scorebook.operators.frames import union_all
from scorebook.plans.build import Build
from scorebook.session import create_local_df
from scorebook.sinks.warehouse import MART, Warehouse

# Control totals for sanity-checking a refresh.
_CONTROL_TOTALS = ("total_salary_millions", "total_home_runs", "total_wins")
_REFRESH_SCHEMA = (
    "report_name string, season_date date, renewed boolean, row_count bigint, "
    "total_salary_millions double, total_home_runs bigint, total_wins bigint"
)


def export_reports(
    build: Build, reports: Sequence[str] = (), *, rebuild: bool = True
) -> DataFrame:
    """Overwrite the named report tables (all seven by default) from one build of the roster and both fact tables.

    Without ``rebuild``, the target's existing marts are read as is. With it, the other exported reports are also
    refreshed, so that none is older than its marts.

    Returns one row per report, read back from its table: its row count and its first and last season.
    """
    validate_names("report", reports, SAVED_REPORTS)
    report_names = list(reports or SAVED_REPORTS)
    warehouse = build.warehouse
    build.run(
        get_upstream_models(MART_MODELS) if rebuild else [], also_needed=MART_MODELS
    )
    if rebuild:
        refresh_reports(
            build,
            MART_MODELS,
            among=[name for name in SAVED_REPORTS if name not in report_names],
        )
    report_dfs = publish_reports(warehouse, report_names)
    return union_all(
        df.select(
            F.lit(name).alias("report_name"),
            F.lit(warehouse.schema(MART)).alias("schema_name"),
            F.count("*").alias("row_count"),
            F.min("season_date").alias("first_season"),
            F.max("season_date").alias("last_season"),
        )
        for name, df in zip(report_names, report_dfs, strict=True)
    )


def refresh_reports(
    build: Build, rebuilt: Collection[str], among: Sequence[str] = tuple(SAVED_REPORTS)
) -> None:
    """Re-export the reports that exist in the target and depend on any of the rebuilt models."""
    warehouse = build.warehouse
    stale = [
        name
        for name in among
        if SAVED_REPORTS[name].models & set(rebuilt) and warehouse.has_table(MART, name)
    ]
    if stale:
        build.run([], also_needed=get_required_marts(stale))
        publish_reports(warehouse, stale)


def refresh_stale_reports(warehouse: Warehouse) -> DataFrame:
    """Re-export the reports that depend on a mart that was fully or partially replaced since their last export.

    Only the target is read: no source is needed and no mart is rebuilt. Up-to-date reports keep their files, and
    reports that were never exported are not created, so the operation is idempotent.

    Returns one row per exported report and season, read back from its table: whether it was refreshed (``renewed``),
    its row count, and its salary, home run and win totals, each null if the report has no such column.

    Raises:
        FileNotFoundError: If a required mart is not published. Nothing is overwritten in that case.
    """
    exported = [name for name in SAVED_REPORTS if warehouse.has_table(MART, name)]
    warehouse.require(MART, get_required_marts(exported or SAVED_REPORTS))
    stale = [name for name in exported if _is_stale(warehouse, name)]
    publish_reports(warehouse, stale)
    summary_dfs = (
        _season_totals(name, warehouse.reopen(MART, name), renewed=name in stale)
        for name in exported
    )
    return union_all(
        [create_local_df(warehouse.spark, [], _REFRESH_SCHEMA), *summary_dfs]
    )


def saved_reports_export(
    spark: SparkSession,
    source_dir: str,
    *,
    reports: Sequence[str] = (),
    target: str | None = None
) -> DataFrame:
    """Export all saved reports, or the named ones, to the production mart."""
    return export_reports(Build(Warehouse(spark, target), source_dir), reports)


def _is_stale(warehouse: Warehouse, report_name: str) -> bool:
    current_versions = {
        model: warehouse.version(MART, model)
        for model in SAVED_REPORTS[report_name].models
    }
    return warehouse.made_from(MART, report_name) != current_versions


def _season_totals(report_name: str, df: DataFrame, *, renewed: bool) -> DataFrame:
    sum_exprs = (
        F.sum(column).alias(column)
        for column in _CONTROL_TOTALS
        if column in df.columns
    )
    totals_df = df.groupBy("season_date").agg(
        F.count("*").alias("row_count"), *sum_exprs
    )
    return totals_df.withColumns(
        {"report_name": F.lit(report_name), "renewed": F.lit(renewed)}
    )
