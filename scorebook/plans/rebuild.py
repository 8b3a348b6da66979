"""Rebuild only the models downstream of a changed source."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.dates import moment
from scorebook.models.registry import MODELS, get_downstream_models
from scorebook.operators.frames import materialize, union_all
from scorebook.plans.build import Build, SharedSummaries
from scorebook.plans.exports import refresh_reports
from scorebook.settings import DEFAULT_SETTINGS, Settings
from scorebook.sinks.warehouse import Warehouse
from scorebook.sources.schemas import RAW_TABLES


def rebuild_dependents(
    build: Build, changed_names: Sequence[str]
) -> dict[str, DataFrame]:
    """Rebuild the models downstream of changed sources or models, and their reports. Returns the models by name."""
    dependents = get_downstream_models(changed_names)
    published = build.run(dependents)
    refresh_reports(build, [model.name for model in dependents])
    return {model.name: published[model.name] for model in dependents}


def measure_load_impact(
    build: Build, changed_source: str, loaded_from: datetime
) -> DataFrame:
    """Measure how a source's rows loaded at or after ``loaded_from`` change each model's row count.

    All models are first built without those rows; then the source's dependents are rebuilt with them. Totals and counts
    that do not depend on the source are computed once and shared by both builds.
    """
    if changed_source not in RAW_TABLES:
        raise ValueError(f"Unknown source: {changed_source}")
    affected_models = {
        model.name
        for model in get_downstream_models([changed_source, *build.source_filters])
    }
    build = replace(build, summaries=SharedSummaries(MODELS.keys() - affected_models))
    baseline_build = replace(
        build, source_filters={changed_source: f"loaded_at < {moment(loaded_from)}"}
    )
    baseline_dfs = baseline_build.run(list(MODELS.values()))
    # These DataFrames are pinned to the baseline files and view definitions, so they can be counted after the rebuild.
    before_df = _row_counts(build.warehouse, baseline_dfs, "rows_before")
    rebuilt = [
        MODELS[name].stored_name for name in rebuild_dependents(build, [changed_source])
    ]
    published = {
        name: build.warehouse.read(model.layer, model.stored_name)
        for name, model in MODELS.items()
    }
    after_df = _row_counts(build.warehouse, published, "rows_after")
    # A single query lets Spark reuse the scans and shuffles that both sides have in common.
    return materialize(before_df.join(after_df, ["model_name", "schema_name"])).select(
        "model_name",
        "schema_name",
        F.col("model_name").isin(rebuilt).alias("rebuilt"),
        "rows_before",
        "rows_after",
    )


def salary_models_rebuild_dev(
    spark: SparkSession,
    source_dir: str,
    *,
    target: str | None = None,
    personal_schema: str = "dev_analyst",
    changed_source: str = "raw_salaries",
    loaded_from: datetime = datetime(2024, 1, 1),
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run ``measure_load_impact`` for the 2024 salary loads in a personal schema, leaving production untouched."""
    warehouse = Warehouse(spark, target, "dev", personal_schema)
    return measure_load_impact(
        Build(warehouse, source_dir, settings), changed_source, loaded_from
    )


def _row_counts(
    warehouse: Warehouse, published: Mapping[str, DataFrame], count_col: str
) -> DataFrame:
    return union_all(
        df.select(
            F.lit(MODELS[name].stored_name).alias("model_name"),
            F.lit(warehouse.schema(MODELS[name].layer)).alias("schema_name"),
            F.count("*").alias(count_col),
        )
        for name, df in published.items()
    )
