"""Rebuild only stale mart tables, so that the job is cheap enough to run frequently.

The audit table ``refresh_log`` records what each table was last built from. Sources are fingerprinted before the
build, so a load that arrives mid-build is picked up by the next refresh.
"""

from collections.abc import Mapping
from dataclasses import astuple, dataclass
from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.dates import to_naive_utc
from scorebook.models.registry import (
    MART_TABLES,
    Table,
    get_source_tables,
    get_upstream_models,
)
from scorebook.operators.frames import union_all
from scorebook.plans.build import Build
from scorebook.plans.exports import refresh_reports
from scorebook.quality.runs import run_data_tests
from scorebook.session import create_local_df
from scorebook.settings import DEFAULT_SETTINGS, Settings
from scorebook.sinks.warehouse import AUDIT, Warehouse
from scorebook.sources.schemas import RAW_TABLES
from scorebook.sources.tables import get_source_fingerprints

LOG_TABLE = "refresh_log"
_LOG_SCHEMA = "model_name string, built_at timestamp_ntz, location string, settings string, sources array<string>"

# Reasons to rebuild a table.
NOT_RECORDED = "not_recorded"
SETTINGS_CHANGED = "settings_changed"
SOURCES_CHANGED = "sources_changed"
_REBUILD_REASONS = (NOT_RECORDED, SETTINGS_CHANGED, SOURCES_CHANGED)

# Reasons to skip a table.
UP_TO_DATE = "up_to_date"
WAITING_FOR_SOURCES = "waiting_for_sources"
TOO_SOON = "too_soon"


@dataclass(frozen=True)
class Provenance:
    """The timestamp and inputs of a table's recorded or prospective build.

    Attributes:
        location: The table's directory. If it differs from the recorded one, another job has replaced the table.
        sources: The file fingerprint of each upstream source.
    """

    model_name: str
    built_at: datetime
    location: str | None
    settings: str
    sources: list[str]


def refresh_reason(
    table: Table, recorded: Provenance | None, current: Provenance
) -> str:
    """Return the reason to rebuild or skip a table, according to its ``refresh`` policy."""
    if recorded is None or recorded.location != current.location:
        return NOT_RECORDED
    if recorded.settings != current.settings:
        return SETTINGS_CHANGED
    source_changed = [
        fingerprint not in recorded.sources for fingerprint in current.sources
    ]
    if not any(source_changed):
        return UP_TO_DATE
    if table.refresh.needs_all_sources and not all(source_changed):
        return WAITING_FOR_SOURCES
    if (
        table.refresh.min_age
        and current.built_at - recorded.built_at < table.refresh.min_age
    ):
        return TOO_SOON
    return SOURCES_CHANGED


def refresh_marts(build: Build, now: datetime) -> DataFrame:
    """Rebuild and test the mart tables that are due, and refresh the exported reports that depend on them.

    Returns one row per table: whether it was rebuilt, the reason, its row count, and its number of test warnings.
    """
    warehouse = build.warehouse
    fingerprints = get_source_fingerprints(
        warehouse.spark, build.source_dir, RAW_TABLES
    )
    log = _read_log(warehouse)

    def get_provenance(table: Table) -> Provenance:
        return Provenance(
            model_name=table.stored_name,
            built_at=to_naive_utc(now),
            location=warehouse.folder(table.layer, table.stored_name).latest(),
            settings=table.refresh.settings_used(build.settings),
            sources=[
                fingerprints[source]
                for source in get_source_tables(get_upstream_models([table.name]))
            ],
        )

    reasons = {
        table: refresh_reason(table, log.get(table.stored_name), get_provenance(table))
        for table in MART_TABLES
    }
    due_tables = [
        table for table, reason in reasons.items() if reason in _REBUILD_REASONS
    ]
    published = build.run(due_tables, also_needed=[table.name for table in MART_TABLES])
    rebuilt = {table.name for table in due_tables}
    # A rebuilt roster may also orphan rows in a fact table that was not rebuilt.
    tests = [test for test in build.tests if rebuilt & {test.model, test.parent}]
    results_df = run_data_tests(warehouse, published, tests)
    refresh_reports(build, rebuilt)
    if due_tables:
        _write_log(
            warehouse,
            log | {table.stored_name: get_provenance(table) for table in due_tables},
        )
    warnings_df = results_df.groupBy("model_name").agg(
        F.count_if(F.col("status") == "warn").alias("tests_warned")
    )
    summary_df = union_all(
        published[table.name].select(
            F.lit(table.stored_name).alias("model_name"),
            F.lit(table in due_tables).alias("rebuilt"),
            F.lit(reason).alias("reason"),
            F.count("*").alias("row_count"),
        )
        for table, reason in reasons.items()
    )
    return summary_df.join(warnings_df, "model_name", "left").fillna(
        0, ["tests_warned"]
    )


def warehouse_refresh(
    spark: SparkSession,
    source_dir: str,
    *,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    now: datetime | None = None,
) -> DataFrame:
    """Rebuild the production marts whose sources or settings changed. ``now`` defaults to the start of the run date."""
    build = Build(Warehouse(spark, target), source_dir, settings)
    return refresh_marts(build, now or datetime.combine(settings.run_date, time.min))


def _read_log(warehouse: Warehouse) -> dict[str, Provenance]:
    if not warehouse.has_table(AUDIT, LOG_TABLE):
        return {}
    return {
        row.model_name: Provenance(*row)
        for row in warehouse.reopen(AUDIT, LOG_TABLE).collect()
    }


def _write_log(warehouse: Warehouse, log: Mapping[str, Provenance]) -> None:
    log_df = create_local_df(warehouse.spark, map(astuple, log.values()), _LOG_SCHEMA)
    warehouse.replace_table(AUDIT, LOG_TABLE, log_df.coalesce(1))
