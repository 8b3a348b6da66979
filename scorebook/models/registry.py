"""Model registry: the dependencies, warehouse layer and materialization of each model."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import timedelta
from string import Formatter
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.models import intermediate, marts, staging
from scorebook.models.spine import Spine
from scorebook.operators.sizes import row_position
from scorebook.settings import DEFAULT_SETTINGS, Settings
from scorebook.sinks.warehouse import INTERMEDIATE, MART, STAGING, Warehouse
from scorebook.sources.schemas import RAW_TABLES
from scorebook.sources.tables import read_source, read_sources


@dataclass(frozen=True)
class View:
    """A model that is stored as a query and computed whenever it is read."""

    materialization: ClassVar[str] = "view"

    name: str
    layer: str
    select: str
    listed_by: tuple[str, ...] = ()

    @property
    def stored_name(self) -> str:
        return self.name

    @property
    def inputs(self) -> tuple[str, ...]:
        return tuple(
            dict.fromkeys(
                field for _, field, _, _ in Formatter().parse(self.select) if field
            )
        )


@dataclass(frozen=True)
class RefreshRule:
    """Conditions for rebuilding a table during a refresh. By default, any source change triggers a rebuild.

    Attributes:
        min_age: Minimum table age before a source change triggers a rebuild.
        needs_all_sources: Whether to also defer the rebuild until every source of the table has changed.
        settings_used: Describes the settings the table depends on. A change in the result always triggers a rebuild.
    """

    min_age: timedelta | None = None
    needs_all_sources: bool = False
    settings_used: Callable[[Settings], str] = lambda settings: ""


@dataclass(frozen=True)
class Table:
    """A model materialized as a table in the mart layer.

    ``transform`` takes the session, the settings and one DataFrame per input. ``alias`` overrides the table name,
    which defaults to the model name. If set, ``summary`` pre-aggregates the first input before ``transform`` runs.
    """

    materialization: ClassVar[str] = "table"
    layer: ClassVar[str] = MART

    name: str
    inputs: tuple[str, ...]
    transform: Callable[..., DataFrame]
    alias: str | None = None
    listed_by: tuple[str, ...] = ()
    refresh: RefreshRule = RefreshRule()
    summary: Callable[[DataFrame], DataFrame] | None = None

    @property
    def stored_name(self) -> str:
        return self.alias or self.name

    def rows(
        self,
        spark: SparkSession,
        settings: Settings,
        dfs: Mapping[str, DataFrame],
        summary_df: DataFrame | None = None,
    ) -> DataFrame:
        """Build the table's DataFrame from named inputs. Pass ``summary_df`` to reuse a precomputed ``summary``."""
        inputs = [dfs[name] for name in self.inputs]
        if self.summary:
            inputs[0] = summary_df or self.summary(inputs[0])
        return self.transform(spark, settings, *inputs)

    def store(self, warehouse: Warehouse, df: DataFrame) -> DataFrame:
        """Overwrite the table, partitioning by ``year`` if present so that readers can prune partitions."""
        return warehouse.replace_table(
            self.layer, self.stored_name, df, ["year"] if "year" in df.columns else []
        )


Model = View | Table

# Topological order: every model comes after its inputs.
MODELS: dict[str, Model] = {
    model.name: model
    for model in (
        View("stg_players", STAGING, staging.PLAYERS),
        View("stg_teams", STAGING, staging.TEAMS),
        View("stg_salaries", STAGING, staging.SALARIES),
        View("stg_game_stats", STAGING, staging.GAME_STATS),
        View(
            "int_pitcher_performance_trends",
            INTERMEDIATE,
            intermediate.PITCHER_TRENDS,
            ("game_date", "game_score"),
        ),
        View(
            "int_player_value_analysis",
            INTERMEDIATE,
            intermediate.PLAYER_VALUE,
            ("year", "value_efficiency"),
        ),
        Table(
            "dim_roster",
            ("stg_players", "stg_teams"),
            lambda spark, settings, *inputs: marts.build_roster(
                *inputs, settings.run_date, settings.featured_team
            ),
            refresh=RefreshRule(
                min_age=timedelta(hours=12),
                needs_all_sources=True,
                settings_used=lambda settings: f"run year {settings.run_date.year}, team {settings.featured_team}",
            ),
        ),
        Table(
            "fct_player_salaries",
            ("stg_salaries", "stg_players", "stg_teams"),
            lambda spark, settings, *inputs: marts.build_contracts(*inputs),
        ),
        Table(
            "player_performance_analysis",
            ("stg_game_stats", "stg_players", "stg_salaries"),
            lambda spark, settings, *inputs: marts.build_player_seasons(*inputs),
            summary=marts.season_totals,
        ),
        Table(
            "pitcher_salary_analysis",
            ("fct_player_salaries",),
            lambda spark, settings, *inputs: marts.build_pitcher_salaries(*inputs),
            listed_by=("year", "salary"),
        ),
        Table(
            "time_spine",
            (),
            lambda spark, settings: Spine.around(settings.run_date).days(spark),
            alias="time_spine_daily",
            refresh=RefreshRule(
                settings_used=lambda settings: f"run date {settings.run_date}"
            ),
        ),
    )
}

MART_TABLES = [model for model in MODELS.values() if isinstance(model, Table)]


def sort_for_display(model: Model, df: DataFrame) -> DataFrame:
    """Sort rows by the model's ``listed_by`` columns, descending with nulls first.

    The stored model is unsorted, so downstream models and tests avoid the cost of a sort. Ties are broken by row
    position; otherwise all rows with the same sort key would be sorted in one task.
    """
    if not model.listed_by:
        return df
    return df.orderBy(*map(F.desc_nulls_first, model.listed_by), row_position(df))


def get_downstream_models(names: Iterable[str]) -> list[Model]:
    """Return the named models and all transitive dependents of the named models or sources, in build order."""
    affected = _validate_names(names)
    for model in MODELS.values():
        if affected.intersection(model.inputs):
            affected.add(model.name)
    return [model for model in MODELS.values() if model.name in affected]


def get_upstream_models(names: Iterable[str]) -> list[Model]:
    """Return the named models and all models they transitively depend on, in build order."""
    required = _validate_names(names)
    for model in reversed(MODELS.values()):
        if model.name in required:
            required.update(model.inputs)
    return [model for model in MODELS.values() if model.name in required]


def get_source_tables(models: Iterable[Model]) -> list[str]:
    """Return the source tables that the models read directly."""
    inputs = {name for model in models for name in model.inputs}
    return [table for table in RAW_TABLES if table in inputs]


class ModelFrames(dict[str, DataFrame]):
    """Maps source and model names to DataFrames built lazily from a source directory. Nothing is published."""

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        settings: Settings = DEFAULT_SETTINGS,
    ):
        super().__init__()
        self._spark = spark
        self._source_dir = source_dir
        self._settings = settings

    def __missing__(self, name: str) -> DataFrame:
        self[name] = self._derive(name)
        return self[name]

    def _derive(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return read_source(self._spark, self._source_dir, name)
        unloaded = [
            table
            for table in get_source_tables(get_upstream_models([name]))
            if table not in self
        ]
        self.update(
            zip(
                unloaded,
                read_sources(self._spark, self._source_dir, *unloaded),
                strict=True,
            )
        )
        model = MODELS[name]
        inputs = {parent: self[parent] for parent in model.inputs}
        if isinstance(model, View):
            return self._spark.sql(model.select, **inputs)
        return model.rows(self._spark, self._settings, inputs)


def _validate_names(names: Iterable[str]) -> set[str]:
    names = set(names)
    if unknown := names.difference(MODELS, RAW_TABLES):
        raise ValueError(f"Unknown model or source: {', '.join(sorted(unknown))}")
    return names
