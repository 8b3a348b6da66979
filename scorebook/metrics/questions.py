"""Metric queries that run directly against a source directory, without materializing any tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.metrics.definitions import (
    FACTS,
    METRICS,
    PLAYER,
    ROSTER,
    ROSTER_ATTRIBUTES,
    Cumulative,
)
from scorebook.metrics.query import query_metrics
from scorebook.metrics.request import CareerFilter, Filter, MetricRequest
from scorebook.models.registry import ModelFrames
from scorebook.operators.frames import union_all
from scorebook.settings import DEFAULT_SETTINGS, Settings

# Default request: pitchers vs. non-pitchers by season.
OVERVIEW = MetricRequest(
    [
        "total_salary_millions",
        "contract_count",
        "total_home_runs",
        "win_loss_ratio",
        "cumulative_salary",
    ],
    ["player__is_pitcher", "metric_time"],
)


def adhoc_metric_query(
    spark: SparkSession,
    source_dir: str,
    request: MetricRequest = OVERVIEW,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run an ad hoc metric request. Validation happens when the ``MetricRequest`` is constructed."""
    return query_metrics(ModelFrames(spark, source_dir, settings), request, settings)


def metric_dimension_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the available filter values of each categorical dimension, as strings, with their mart row counts."""
    frames = ModelFrames(spark, source_dir)
    dimension_sources = [
        (ROSTER, PLAYER, ROSTER_ATTRIBUTES),
        *((fact.model, fact.entity, fact.attributes) for fact in FACTS),
    ]
    unpivoted_df = union_all(
        frames[model]
        .selectExpr(*(f"string({column}) AS {entity}__{column}" for column in columns))
        .unpivot([], None, "dimension", "value")
        for model, entity, columns in dimension_sources
    )
    return unpivoted_df.groupBy("dimension", "value").agg(
        F.count("*").alias("row_count")
    )


def salary_metrics_by_team(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return total, average and maximum salary and contract count by team name, league, division and season."""
    request = MetricRequest(
        ["total_salary", "average_salary", "max_salary", "contract_count"],
        [
            "player_salary__team_name",
            "player_salary__league",
            "player_salary__division",
            "metric_time",
        ],
    )
    return adhoc_metric_query(spark, source_dir, request)


def pitching_metrics_filtered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return pitching metrics by season, filtered to players listed as pitchers on the roster."""
    request = MetricRequest(
        [
            "total_wins",
            "total_losses",
            "total_innings_pitched",
            "win_loss_ratio",
            "average_era",
        ],
        ["metric_time"],
        [Filter("player__is_pitcher", "=", True)],
    )
    return adhoc_metric_query(spark, source_dir, request)


def pay_and_output_by_roster_position(
    spark: SparkSession, source_dir: str
) -> DataFrame:
    """Return total salary, contract count, home runs and wins by roster position and season."""
    request = MetricRequest(
        ["total_salary", "contract_count", "total_home_runs", "total_wins"],
        ["player__position", "metric_time"],
    )
    return adhoc_metric_query(spark, source_dir, request)


def power_hitter_pay_by_league(
    spark: SparkSession, source_dir: str, *, career_home_runs: int = 10
) -> DataFrame:
    """Return contract count and salary by league and season for players with at least ``career_home_runs``."""
    request = MetricRequest(
        ["contract_count", "total_salary", "average_salary"],
        ["player_salary__league", "metric_time"],
        careers=[CareerFilter("total_home_runs", ">=", career_home_runs)],
    )
    return adhoc_metric_query(spark, source_dir, request)


def career_metrics_by_player(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return career salary and performance metrics for every player ID in either fact table."""
    salary_metrics = ["total_salary", "max_salary"]
    performance_metrics = [
        "total_hits",
        "total_home_runs",
        "total_wins",
        "total_losses",
        "win_loss_ratio",
        "salary_per_hit",
    ]
    return adhoc_metric_query(
        spark,
        source_dir,
        MetricRequest(salary_metrics + performance_metrics, ["player"]),
    )


def all_metrics_overall(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a one-row summary of all non-cumulative metrics."""
    names = [
        name for name, metric in METRICS.items() if not isinstance(metric, Cumulative)
    ]
    return adhoc_metric_query(spark, source_dir, MetricRequest(names))


def cumulative_salary_by_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return total salary up to and including each year of the time spine."""
    return adhoc_metric_query(
        spark, source_dir, MetricRequest(["cumulative_salary"], ["metric_time"])
    )


def cumulative_home_runs_by_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return total home runs up to and including each year of the time spine."""
    return adhoc_metric_query(
        spark, source_dir, MetricRequest(["cumulative_home_runs"], ["metric_time"])
    )


def cumulative_home_runs_by_player(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each player's cumulative home runs per spine year from their first season, including inactive years."""
    return adhoc_metric_query(
        spark,
        source_dir,
        MetricRequest(["cumulative_home_runs"], ["player", "metric_time"]),
    )
