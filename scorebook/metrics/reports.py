"""The seven saved reports. Each is a metric request exported as a mart table of the same name.

A report reads the marts that already exist in its target and derives only the missing ones from the sources.
Reports grouped by ``player__full_name`` merge players who share a name; ``dq_namesake_collisions`` lists those cases.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from scorebook.metrics.query import query_metrics
from scorebook.metrics.request import MetricRequest
from scorebook.models.registry import ModelFrames
from scorebook.session import run_concurrently
from scorebook.sinks.warehouse import MART, Warehouse

_PAYROLL_METRICS = [
    "total_salary_millions",
    "average_salary_millions",
    "contract_count",
]
_BY_SEASON = ["metric_time"]
_BY_NAME_AND_SEASON = ["player__full_name", "metric_time"]

SAVED_REPORTS = {
    "salary_by_position_and_season": MetricRequest(
        _PAYROLL_METRICS, ["player_salary__position", "metric_time"]
    ),
    "salary_by_league_and_season": MetricRequest(
        _PAYROLL_METRICS, ["player_salary__league", "metric_time"]
    ),
    "pitcher_performance_by_season": MetricRequest(
        [
            "total_wins",
            "total_saves",
            "total_strikeouts_pitched",
            "average_era",
            "win_loss_ratio",
        ],
        _BY_SEASON,
    ),
    "home_run_leaders_by_season": MetricRequest(
        ["total_home_runs", "total_rbi", "salary_per_home_run"], _BY_NAME_AND_SEASON
    ),
    "pitcher_cost_efficiency": MetricRequest(
        ["total_wins", "average_era", "total_salary_millions", "salary_per_win"],
        _BY_NAME_AND_SEASON,
    ),
    "batting_trends_by_season": MetricRequest(
        [
            "total_hits",
            "total_home_runs",
            "total_rbi",
            "total_stolen_bases",
            "total_runs",
            "average_batting_average",
        ],
        _BY_SEASON,
    ),
    "salary_efficiency_by_season": MetricRequest(
        [
            "total_salary_millions",
            "salary_per_hit",
            "salary_per_home_run",
            "salary_per_win",
        ],
        _BY_SEASON,
    ),
}


def get_required_marts(reports: Iterable[str]) -> set[str]:
    """Return the marts needed for the metrics and dimensions of the given saved reports."""
    return {model for name in reports for model in SAVED_REPORTS[name].models}


def publish_reports(
    warehouse: Warehouse,
    reports: Sequence[str],
    fallback_marts: Mapping[str, DataFrame] | None = None,
) -> list[DataFrame]:
    """Run saved reports against the published marts, overwrite their tables concurrently, and return those tables.

    Each table records the versions of its upstream marts. Versions are captured before the marts are read, so a
    concurrent mart overwrite leaves the report marked as stale rather than incorrectly up to date.

    Args:
        fallback_marts: DataFrames to use for marts that are missing from the target.
    """
    versions = {
        model: warehouse.version(MART, model) for model in get_required_marts(reports)
    }
    marts = {
        model: (
            warehouse.reopen(MART, model)
            if version or fallback_marts is None
            else fallback_marts[model]
        )
        for model, version in versions.items()
    }

    def write_report(name: str) -> DataFrame:
        request = SAVED_REPORTS[name]
        upstream_versions = {model: versions[model] for model in request.models}
        return warehouse.replace_table(
            MART, name, query_metrics(marts, request), made_from=upstream_versions
        )

    return run_concurrently(warehouse.spark, write_report, reports)


def salary_by_position_and_season(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Export total and average salary in millions and contract count by position and season."""
    return _export(spark, source_dir, target, "salary_by_position_and_season")


def salary_by_league_and_season(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Export total and average salary in millions and contract count by the paying team's league and season."""
    return _export(spark, source_dir, target, "salary_by_league_and_season")


def pitcher_performance_by_season(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Export wins, saves, strikeouts, average ERA and win-loss ratio by season for all players who pitched."""
    return _export(spark, source_dir, target, "pitcher_performance_by_season")


def home_run_leaders_by_season(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Export home runs, RBI and salary per home run by player name and season, unranked."""
    return _export(spark, source_dir, target, "home_run_leaders_by_season")


def pitcher_cost_efficiency(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Export wins, ERA, salary and salary per win for every name and season in either fact table, at any position."""
    return _export(spark, source_dir, target, "pitcher_cost_efficiency")


def batting_trends_by_season(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Export batting totals across all players and the mean of their integer batting averages by season."""
    return _export(spark, source_dir, target, "batting_trends_by_season")


def salary_efficiency_by_season(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Export total payroll and the players' average salary per hit, home run and win by season."""
    return _export(spark, source_dir, target, "salary_efficiency_by_season")


def _export(
    spark: SparkSession, source_dir: str, target: str | None, name: str
) -> DataFrame:
    return publish_reports(
        Warehouse(spark, target), [name], ModelFrames(spark, source_dir)
    )[0]
