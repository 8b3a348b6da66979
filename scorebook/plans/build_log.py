"""Persistent log of the tables that a build has completed, used to resume an interrupted build."""

from threading import Lock

from scorebook.models.registry import (
    MART_TABLES,
    Table,
    get_source_tables,
    get_upstream_models,
)
from scorebook.plans.build import Build
from scorebook.session import create_local_df
from scorebook.sinks.warehouse import AUDIT
from scorebook.sources.schemas import RAW_TABLES
from scorebook.sources.tables import get_source_fingerprints

LOG_TABLE = "build_log"
_LOG_SCHEMA = "run_date date, featured_team string, attempt int, model_name string, sources array<string>"


class BuildLog:
    """Tracks the progress of one build attempt.

    The audit table ``build_log`` describes the target's latest build: one row with a null model name for each attempt
    started, and one row for each table published, with its source fingerprints. With ``resume``, this attempt
    continues that build if the settings match. Otherwise it starts a new one. A table whose sources have since changed
    is treated as incomplete, so a resumed build gives the same result as an uninterrupted one.
    """

    def __init__(self, build: Build, *, resume: bool):
        self._warehouse = warehouse = build.warehouse
        self._build = (build.settings.run_date, build.settings.featured_team)
        fingerprints = get_source_fingerprints(
            warehouse.spark, build.source_dir, RAW_TABLES
        )
        self._sources = {
            table.stored_name: [
                fingerprints[source]
                for source in get_source_tables(get_upstream_models([table.name]))
            ]
            for table in MART_TABLES
        }
        self._lock = Lock()
        self._entries: list[tuple[int, str | None]] = []
        if resume and warehouse.has_table(AUDIT, LOG_TABLE):
            self._entries = [
                (row.attempt, row.model_name)
                for row in warehouse.reopen(AUDIT, LOG_TABLE).collect()
                if row[:2] == self._build
                and row.sources == self._sources.get(row.model_name)
            ]
        self.attempt = 1 + max((attempt for attempt, _ in self._entries), default=0)

    @property
    def finished(self) -> dict[str, int]:
        """Mapping from each completed table's stored name to the attempt that published it."""
        return {name: attempt for attempt, name in self._entries if name is not None}

    def begin(self) -> None:
        """Log the attempt, so that a failure before its first table is not mistaken for the last completed build."""
        self._add(None)

    def record(self, table: Table) -> None:
        """Log a table as published."""
        self._add(table.stored_name)

    def _add(self, model_name: str | None) -> None:
        with self._lock:
            self._entries.append((self.attempt, model_name))
            entries = [
                (*self._build, attempt, name, self._sources.get(name))
                for attempt, name in self._entries
            ]
            log_df = create_local_df(self._warehouse.spark, entries, _LOG_SCHEMA)
            self._warehouse.replace_table(AUDIT, LOG_TABLE, log_df.coalesce(1))
