"""Runners for data tests and rules. Failures are written to the audit layer."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.rates import INNINGS_IN_THIRDS
from scorebook.models.registry import MODELS, ModelFrames
from scorebook.operators.frames import materialize_each, union_all
from scorebook.quality.census import PlayerRowCounts
from scorebook.quality.checks import (
    ACCEPTED_VALUES,
    UNIQUE,
    DataTest,
    ScreeningResult,
    find_failures,
    find_duplicate_values,
    route_failures,
    screen_model,
)
from scorebook.quality.suites import DATA_TESTS, get_required_models
from scorebook.session import (
    COMPILABLE_STAGES,
    configured,
    create_local_df,
    run_concurrently,
)
from scorebook.sinks.warehouse import (
    AUDIT,
    DESTINATION,
    INTERMEDIATE,
    MART,
    STAGING,
    Warehouse,
)
from scorebook.sources.tables import read_source

BOX_SCORE_RULES = {
    "hits_within_at_bats": "hits <= at_bats",
    "home_runs_within_hits": "home_runs <= hits",
    "at_bats_not_negative": "at_bats >= 0",
    "one_decision": "win + loss <= 1",
    "innings_in_thirds": INNINGS_IN_THIRDS,
}


def screen_models(
    spark: SparkSession,
    frames: Mapping[str, DataFrame],
    tests: Sequence[DataTest],
    model_names: Sequence[str],
) -> dict[str, ScreeningResult]:
    """Run ``screen_model`` on the named models concurrently, so their tests and counts do not each recompute the joins."""
    required_frames = {
        name: frames[name] for name in {*model_names, *get_required_models(tests)}
    }

    def screen_by_name(name: str) -> ScreeningResult:
        return screen_model(
            required_frames[name],
            [test for test in tests if test.model == name],
            required_frames,
        )

    return dict(
        zip(
            model_names,
            run_concurrently(spark, screen_by_name, model_names),
            strict=True,
        )
    )


def run_data_tests(
    warehouse: Warehouse,
    frames: Mapping[str, DataFrame],
    tests: Sequence[DataTest],
    screenings: Mapping[str, ScreeningResult] | None = None,
    folder_suffix: str = "failures",
    census: PlayerRowCounts | None = None,
) -> DataFrame:
    """Overwrite each test's audit table, and return one row per test with its ``failures`` and ``status``.

    ``failures`` counts distinct values for ``unique`` and ``accepted_values``, and rows for the other test types.

    Args:
        frames: The tested models and their parents, by name.
        screenings: The result of ``screen_models`` for a subset of the models, using the same tests.
        folder_suffix: A model's audit tables share the folder ``<model>_<suffix>``. Running a subset of its tests
            requires a separate suffix, or the other tests' files would be treated as superseded.
        census: The result of ``count_player_rows`` for all the models, using the same tests.
    """
    models = {test.model: frames[test.model] for test in tests}
    parents = {test.parent: frames[test.parent] for test in tests if test.parent}

    def run_model_tests(model: str) -> DataFrame:
        model_tests = [test for test in tests if test.model == model]
        unknown_ids = (
            census.unknown_players(model)
            if census and any(test.looks_up_players for test in model_tests)
            else None
        )
        failures_df = find_failures(
            models[model],
            model_tests,
            parents,
            (screenings or {}).get(model),
            unknown_ids,
        )
        return _store_failures(
            warehouse,
            f"{model}_{folder_suffix}",
            failures_df,
            models[model].columns,
            model_tests,
        )

    test_metadata_df = create_local_df(
        warehouse.spark,
        [(test.name, test.model, test.kind, test.column) for test in tests],
        f"{DESTINATION} string, model_name string, test_type string, column_name string",
    )
    empty_df = create_local_df(
        warehouse.spark, [], f"{DESTINATION} string, bad_value string"
    )
    with configured(warehouse.spark, COMPILABLE_STAGES):
        failure_dfs = run_concurrently(warehouse.spark, run_model_tests, models)
    failure_counts = (
        union_all([empty_df, *failure_dfs])
        .groupBy(DESTINATION)
        .agg(
            F.count("*").alias("bad_rows"),
            F.countDistinct("bad_value").alias("bad_values"),
        )
    )
    return test_metadata_df.join(failure_counts, DESTINATION, "left").selectExpr(
        "model_name",
        "test_type",
        "column_name",
        f"coalesce(if(test_type = '{ACCEPTED_VALUES}', bad_values, bad_rows), 0) AS failures",
        "if(failures > 0, 'warn', 'pass') AS status",
    )


def check_rules(
    warehouse: Warehouse, dataset: str, df: DataFrame, rules: Mapping[str, str | Column]
) -> DataFrame:
    """Validate rows against named rules, and return each row once per rule it violates, with ``rule_name``.

    A rule that evaluates to null passes. Each rule's failing rows overwrite the audit table
    ``rule_<dataset>_<rule>``.
    """
    if not rules:
        raise ValueError("Give at least one rule.")
    prefix = f"rule_{dataset}_"
    conditions = {
        prefix + name: ~(F.expr(rule) if isinstance(rule, str) else rule)
        for name, rule in rules.items()
    }
    stored_df = warehouse.replace_tables(
        AUDIT,
        f"{dataset}_rules",
        _compact_failures(route_failures(df, conditions)),
        dict.fromkeys(conditions, df.columns),
    )
    return stored_df.select(
        F.substr(DESTINATION, F.lit(len(prefix) + 1)).alias("rule_name"), *df.columns
    )


def dq_staging_tests(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Run the 22 staging model tests and return one row per test."""
    return _test_layer(spark, source_dir, target, STAGING)


def dq_intermediate_tests(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Run the seven intermediate model tests and return one row per test."""
    return _test_layer(spark, source_dir, target, INTERMEDIATE)


def dq_mart_tests(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Run the 22 mart tests on marts computed from the current sources and return one row per test."""
    return _test_layer(spark, source_dir, target, MART)


def dq_duplicate_keys(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Store and return the keys that fail the five uniqueness tests, with their row counts."""
    frames = ModelFrames(spark, source_dir)
    duplicate_keys = union_all(
        find_duplicate_values(frames[test.model], test.column).select(
            F.lit(test.model).alias("model_name"),
            F.col(test.column).alias("key_value"),
            "n_records",
        )
        for test in DATA_TESTS
        if test.kind == UNIQUE
    )
    return Warehouse(spark, target).replace_table(
        AUDIT, "duplicate_keys", duplicate_keys
    )


def dq_unaccepted_values(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Store and return the invalid positions, position codes and leagues in staging, with their row counts."""
    frames = ModelFrames(spark, source_dir)
    invalid_df = union_all(
        frames[test.model]
        .where(test.is_unaccepted())
        .select(F.lit(test.model), F.lit(test.column), test.column)
        .toDF("model_name", "column_name", "bad_value")
        for test in DATA_TESTS
        if test.kind == ACCEPTED_VALUES and MODELS[test.model].layer == STAGING
    )
    counts = invalid_df.groupBy(*invalid_df.columns).agg(
        F.count("*").alias("n_records")
    )
    return Warehouse(spark, target).replace_table(AUDIT, "unaccepted_values", counts)


def dq_box_score_rules(
    spark: SparkSession,
    source_dir: str,
    *,
    rules: Mapping[str, str | Column] = BOX_SCORE_RULES,
    target: str | None = None,
) -> DataFrame:
    """Validate box scores against named rules and return one row per record and violated rule."""
    game_stats_df = read_source(spark, source_dir, "raw_game_stats")
    failures_df = check_rules(
        Warehouse(spark, target), "box_score", game_stats_df, rules
    )
    return failures_df.select(
        "rule_name", "game_id", "player_id", "game_date", "loaded_at"
    )


def _test_layer(
    spark: SparkSession, source_dir: str, target: str | None, layer: str
) -> DataFrame:
    tests = [test for test in DATA_TESTS if MODELS[test.model].layer == layer]
    frames = ModelFrames(spark, source_dir)
    model_names = list(dict.fromkeys(test.model for test in tests))
    if layer == MART:
        # Materialize the marts: they join all sources, and uniqueness and relationship tests would recompute them.
        frames.update(
            materialize_each(spark, {name: frames[name] for name in model_names})
        )
    screenings = screen_models(
        spark, frames, tests, model_names if layer == INTERMEDIATE else []
    )
    return run_data_tests(Warehouse(spark, target), frames, tests, screenings)


def _store_failures(
    warehouse: Warehouse,
    folder_name: str,
    failures_df: DataFrame,
    columns: Sequence[str],
    tests: Sequence[DataTest],
) -> DataFrame:
    """Store one model's failures. Return each row's test name and, for ``accepted_values`` tests, its invalid value."""
    columns_by_table = {
        test.name: [test.column, "n_records"] if test.kind == UNIQUE else columns
        for test in tests
    }
    stored_df = warehouse.replace_tables(
        AUDIT, folder_name, _compact_failures(failures_df), columns_by_table
    )
    bad_values = [
        F.when(F.col(DESTINATION) == test.name, F.col(test.column).cast("string"))
        for test in tests
        if test.kind == ACCEPTED_VALUES
    ]
    return stored_df.select(
        DESTINATION,
        F.coalesce(*bad_values, F.lit(None).cast("string")).alias("bad_value"),
    )


def _compact_failures(failures_df: DataFrame) -> DataFrame:
    """Rebalance failures by test. Each input task has few, so this avoids writing a small file per task and test."""
    return failures_df.hint("rebalance", DESTINATION)
