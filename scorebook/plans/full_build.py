"""Build the full warehouse, or resume an interrupted build."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.models.registry import MART_TABLES, MODELS, Model, Table
from scorebook.operators.frames import union_all
from scorebook.plans.build import Build
from scorebook.plans.build_log import LOG_TABLE, BuildLog
from scorebook.plans.exports import refresh_reports
from scorebook.quality.census import PlayerRowCounts, count_player_rows
from scorebook.quality.runs import run_data_tests, screen_models
from scorebook.quality.suites import get_required_models
from scorebook.session import COMPILABLE_STAGES, configured, create_local_df
from scorebook.settings import DEFAULT_SETTINGS, Settings
from scorebook.sinks.warehouse import AUDIT, INTERMEDIATE, PRODUCTION, Warehouse


def warehouse_build(
    spark: SparkSession,
    source_dir: str,
    *,
    target: str | None = None,
    environment: str = PRODUCTION,
    personal_schema: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish all eleven models, run their 51 data tests as warnings, and summarize what was published."""
    return build_all_models(
        Build(
            Warehouse(spark, target, environment, personal_schema), source_dir, settings
        )
    )


def build_all_models(build: Build, *, resume: bool = False) -> DataFrame:
    """Rebuild and test every model, and refresh the reports already exported to the target.

    With ``resume``, skip the tables that the target's latest build completed from the same sources.
    """
    log = BuildLog(build, resume=resume)
    pending_models = [
        model for model in MODELS.values() if model.stored_name not in log.finished
    ]
    log.begin()
    with configured(build.warehouse.spark, COMPILABLE_STAGES):
        published = build.run(
            pending_models, also_needed=MODELS, on_table_published=log.record
        )
        refresh_reports(build, MODELS)
        return _check_and_summarize(build, published, list(MODELS.values()))


def build_selected_models(build: Build, models: Sequence[Model]) -> DataFrame:
    """Rebuild, test and summarize only the given models, and refresh the exported reports that depend on them."""
    model_names = [model.name for model in models]
    published = build.run(
        models, also_needed=get_required_models(build.tests_of(model_names))
    )
    refresh_reports(build, model_names)
    return _check_and_summarize(build, published, models)


def check_models(build: Build, model_names: Sequence[str]) -> DataFrame:
    """Run data tests on the named models as published, building only missing models. Returns one row per test."""
    tests = build.tests_of(model_names)
    return run_data_tests(
        build.warehouse, build.run([], also_needed=get_required_models(tests)), tests
    )


def resume_mart_build(build: Build, max_tables: int | None = None) -> None:
    """Run one build attempt for the mart tables missing from the target's build log. No-op if none are missing.

    Args:
        max_tables: Stop after this many tables, for instance to fit a maintenance window.
    """
    log = BuildLog(build, resume=True)
    if pending_tables := [
        table for table in MART_TABLES if table.stored_name not in log.finished
    ][:max_tables]:
        log.begin()
        build.run(pending_tables, on_table_published=log.record)


def warehouse_build_resume(
    spark: SparkSession,
    source_dir: str,
    *,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    first_attempt_tables: int = 2,
) -> DataFrame:
    """Build the marts in two attempts: the first stops early, and the second resumes from the target's build log.

    Returns one row per table, read back from the target: the attempt that built it, its row count and total salary.
    """
    build = Build(Warehouse(spark, target), source_dir, settings)
    resume_mart_build(build, first_attempt_tables)
    resume_mart_build(build)
    attempts_df = build.warehouse.reopen(AUDIT, LOG_TABLE).selectExpr(
        "model_name", "attempt AS built_in_attempt"
    )
    return attempts_df.join(
        union_all(_summarize_table(build.warehouse, table) for table in MART_TABLES),
        "model_name",
    )


def _check_and_summarize(
    build: Build, published: Mapping[str, DataFrame], models: Sequence[Model]
) -> DataFrame:
    """Run the models' data tests. Returns one row per model with its schema name and row, player and test counts."""
    warehouse = build.warehouse
    tests = build.tests_of([model.name for model in models])
    screened = screen_models(
        warehouse.spark,
        published,
        tests,
        [m.name for m in models if m.layer == INTERMEDIATE],
    )
    models_to_count = get_required_models(tests).union(model.name for model in models)
    row_counts = count_player_rows(
        {name: published[name] for name in sorted(models_to_count)}, tests, screened
    )
    results_df = run_data_tests(
        warehouse, published, tests, screened, census=row_counts
    )
    model_counts_df = _get_model_counts(warehouse, models, published, row_counts)
    test_counts_df = results_df.groupBy("model_name").agg(
        F.count("*").alias("tests_run"),
        F.count_if(F.col("status") == "warn").alias("tests_warned"),
    )
    return model_counts_df.join(test_counts_df, "model_name", "left").fillna(
        0, ["tests_run", "tests_warned"]
    )


def _get_model_counts(
    warehouse: Warehouse,
    models: Sequence[Model],
    published: Mapping[str, DataFrame],
    row_counts: PlayerRowCounts,
) -> DataFrame:
    metadata_df = create_local_df(
        warehouse.spark,
        [
            (
                model.name,
                model.stored_name,
                warehouse.schema(model.layer),
                model.materialization,
            )
            for model in models
        ],
        "model string, model_name string, schema_name string, materialization string",
    )
    has_player_id = F.col("model").isin(
        [name for name, df in published.items() if "player_id" in df.columns]
    )
    counts_df = metadata_df.join(row_counts.sizes(), "model", "left").fillna(
        0, ["row_count", "player_count"]
    )
    return counts_df.withColumn(
        "player_count", F.when(has_player_id, F.col("player_count"))
    ).drop("model")


def _summarize_table(warehouse: Warehouse, table: Table) -> DataFrame:
    df = warehouse.reopen(table.layer, table.stored_name)
    total_salary = (
        F.sum("salary") if "salary" in df.columns else F.lit(None).cast("bigint")
    )
    return df.select(
        F.lit(table.stored_name).alias("model_name"),
        F.count("*").alias("row_count"),
        total_salary.alias("total_salary"),
    )
