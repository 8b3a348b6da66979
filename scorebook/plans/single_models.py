"""Jobs that publish a single model. Each returns the published rows, in the model's display order if it has one."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.models.registry import (
    MODELS,
    ModelFrames,
    sort_for_display,
    get_upstream_models,
)
from scorebook.models.spine import Spine
from scorebook.plans.build import Build
from scorebook.session import create_local_df
from scorebook.settings import DEFAULT_SETTINGS, Settings
from scorebook.sinks.warehouse import Warehouse
from scorebook.sources.tables import read_source


def stg_players(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Publish the view of player records with a full name and a position code."""
    return _publish_view(spark, source_dir, target, "stg_players")


def stg_teams(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Publish the view of teams with a full name and a league code."""
    return _publish_view(spark, source_dir, target, "stg_teams")


def stg_salaries(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Publish the view of salaries with the amount in millions and a flag for seasons from 2020 onward."""
    return _publish_view(spark, source_dir, target, "stg_salaries")


def stg_game_stats(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Publish the view of box-score lines with integer batting and pitching rates."""
    return _publish_view(spark, source_dir, target, "stg_game_stats")


def int_pitcher_performance_trends(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Publish the view of pitchers' outings with their rates, game score and full-season totals."""
    return _publish_view(spark, source_dir, target, "int_pitcher_performance_trends")


def int_player_value_analysis(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Publish the view that evaluates each player-season against its salary and against peers at the same position."""
    return _publish_view(spark, source_dir, target, "int_player_value_analysis")


def dim_roster(
    spark: SparkSession,
    source_dir: str,
    *,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rebuild the player dimension. ``settings`` provides the featured team and the run date used to compute ages."""
    return _publish_table(spark, source_dir, target, "dim_roster", settings)


def fct_player_salaries(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Rebuild the contract fact table, enriched with player and team attributes."""
    return _publish_table(spark, source_dir, target, "fct_player_salaries")


def player_performance_analysis(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Rebuild the player-season fact table: totals, salary, and cost per hit, home run and win."""
    return _publish_table(spark, source_dir, target, "player_performance_analysis")


def pitcher_salary_analysis(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Rebuild the table of pitcher contracts since 2019, with yearly aggregates across all pitchers."""
    return _publish_table(spark, source_dir, target, "pitcher_salary_analysis")


def time_spine_daily(
    spark: SparkSession,
    source_dir: str,
    *,
    target: str | None = None,
    run_date: date | None = None
) -> DataFrame:
    """Rebuild the daily time spine.

    ``run_date`` defaults to the date of the latest box-score load. If neither is available, the table is empty.
    """
    if run_date is None:
        run_date = (
            read_source(spark, source_dir, "raw_game_stats")
            .select(F.max("loaded_at").cast("date"))
            .first()[0]
        )
    spine_df = (
        Spine.around(run_date).days(spark)
        if run_date
        else create_local_df(spark, [], "date_day date")
    )
    return MODELS["time_spine"].store(Warehouse(spark, target), spine_df)


def _publish_view(
    spark: SparkSession, source_dir: str, target: str | None, model_name: str
) -> DataFrame:
    published = Build(Warehouse(spark, target), source_dir).run(
        get_upstream_models([model_name])
    )
    return sort_for_display(MODELS[model_name], published[model_name])


def _publish_table(
    spark: SparkSession,
    source_dir: str,
    target: str | None,
    model_name: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    model = MODELS[model_name]
    df = ModelFrames(spark, source_dir, settings)[model_name]
    return sort_for_display(model, model.store(Warehouse(spark, target), df))
