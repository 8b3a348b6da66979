"""User-defined boolean expression tests on the columns of any model.

Pass them to a ``Build`` along with the other data tests, or run them standalone with ``dq_model_expression_tests``.
"""

from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.aggregates import sum_or_zero
from scorebook.metrics.request import validate_names
from scorebook.models.registry import MODELS, ModelFrames
from scorebook.operators.frames import union_all
from scorebook.quality.checks import EXPRESSION, DataTest, ScreeningResult
from scorebook.quality.runs import run_data_tests, screen_models
from scorebook.session import create_local_df
from scorebook.settings import DEFAULT_SETTINGS, Settings
from scorebook.sinks.warehouse import AUDIT, STAGING, Warehouse
from scorebook.sources.schemas import COLUMNS, RAW_TABLES, to_ddl


def expression_test(model: str, name: str, condition: str) -> DataTest:
    """Create a test that fails the rows for which a SQL condition is false. Rows for which it is null pass."""
    return DataTest(model, EXPRESSION, name, expression=condition)


PLAUSIBILITY_TESTS = (
    expression_test("stg_salaries", "salary_positive", "salary > 0"),
    expression_test("stg_game_stats", "average_at_most_one", "batting_average <= 1"),
    expression_test(
        "int_pitcher_performance_trends", "strikeout_rate_possible", "k_per_9 <= 27"
    ),
    expression_test(
        "int_player_value_analysis",
        "position_has_peers",
        "league_avg_home_runs IS NOT NULL",
    ),
    expression_test("dim_roster", "age_plausible", "age BETWEEN 16 AND 60"),
    expression_test("fct_player_salaries", "team_named", "team_name IS NOT NULL"),
    expression_test("player_performance_analysis", "era_plausible", "season_era <= 20"),
    expression_test(
        "pitcher_salary_analysis",
        "salary_within_range",
        "salary BETWEEN min_salary AND max_salary",
    ),
)


def validate_expression_tests(warehouse: Warehouse, tests: Iterable[DataTest]) -> None:
    """Validate the expression tests in ``tests`` against empty models, to fail fast before a build. No data is read.

    Raises:
        ValueError: If a model is unknown, a test name is duplicated or is not a valid table name, or a condition
            references an unknown column or is not a row-level boolean expression.
    """
    expression_tests = [test for test in tests if test.kind == EXPRESSION]
    if not expression_tests:
        return
    validate_names("model", list({test.model for test in expression_tests}), MODELS)
    table, test_count = Counter(
        warehouse.name(AUDIT, test.name).lower() for test in expression_tests
    ).most_common(1)[0]
    if test_count > 1:
        raise ValueError(
            f"Several tests would store their failures in {table}. Give each its own name."
        )
    empty_frames = ModelFrames(warehouse.spark, source_dir="")
    empty_frames.update(
        {
            source: create_local_df(warehouse.spark, [], to_ddl(COLUMNS[source]))
            for source in RAW_TABLES
        }
    )
    for test in expression_tests:
        _check_condition(test, empty_frames[test.model])


def dq_model_expression_tests(
    spark: SparkSession,
    source_dir: str,
    *,
    tests: Sequence[DataTest] = PLAUSIBILITY_TESTS,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run expression tests on models computed from the current sources. Return one row per test, including passes.

    Each test overwrites the audit table ``expression_<model>_<name>`` with its full failing rows. Duplicate rows are
    counted. Failures set ``status`` to 'warn' and never abort the run.
    """
    if not tests or any(test.kind != EXPRESSION for test in tests):
        raise ValueError(
            "Give at least one expression test, and no test of another kind."
        )
    warehouse = Warehouse(spark, target)
    validate_expression_tests(warehouse, tests)
    frames = ModelFrames(spark, source_dir, settings)
    models = {test.model: frames[test.model] for test in tests}
    models_to_screen = [
        name
        for name, df in models.items()
        if MODELS[name].layer != STAGING and "player_id" in df.columns
    ]
    screenings = screen_models(spark, models, tests, models_to_screen)
    results = run_data_tests(
        warehouse, models, tests, screenings, folder_suffix="expression_failures"
    )
    row_counts = union_all(
        _count_tested_rows(name, df, screenings.get(name))
        for name, df in models.items()
    )
    return results.join(row_counts, "model_name").selectExpr(
        "model_name", "column_name AS test_name", "rows_tested", "failures", "status"
    )


def _check_condition(test: DataTest, df: DataFrame) -> None:
    test_label = f"Test {test.column!r} of {test.model}"
    try:
        dtypes = [dtype for _, dtype in df.selectExpr(test.expression).dtypes]
        if dtypes != ["boolean"]:
            raise ValueError(
                f"{test_label} must be true or false, but {test.expression!r} gives {', '.join(dtypes)}."
            )
        # Unlike a select, a filter rejects aggregate, window and generator expressions.
        df.where(test.is_broken())
    except AnalysisException as exc:
        raise ValueError(
            f"{test_label} is not a condition on its rows: {exc.getMessage()}"
        ) from None


def _count_tested_rows(
    model: str, df: DataFrame, screening: ScreeningResult | None
) -> DataFrame:
    counts = (
        screening.rows_per_player
        if screening
        else df.select(F.lit(1).alias("row_count"))
    )
    return counts.select(
        F.lit(model).alias("model_name"), sum_or_zero("row_count", "rows_tested")
    )
