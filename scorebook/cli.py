"""Command-line interface. Run ``python -m scorebook <command> --help`` for each command's usage."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from scorebook.jobs import JOBS
from scorebook.metrics.definitions import DIMENSIONS, MART_MODELS, METRICS
from scorebook.metrics.query import query_metrics
from scorebook.metrics.reports import SAVED_REPORTS
from scorebook.metrics.request import (
    OPERATORS,
    AnyOf,
    CareerFilter,
    Filter,
    MetricRequest,
    validate_names,
    reachable_dimensions,
)
from scorebook.models.registry import (
    MODELS,
    ModelFrames,
    get_downstream_models,
    get_upstream_models,
)
from scorebook.operators.frames import cached
from scorebook.plans.backfill import backfill_seasons
from scorebook.plans.build import Build
from scorebook.plans.exports import export_reports, refresh_stale_reports
from scorebook.plans.full_build import (
    build_all_models,
    build_selected_models,
    check_models,
)
from scorebook.plans.refresh import refresh_marts
from scorebook.quality.changes import GRAINS, compare_warehouses
from scorebook.quality.expressions import expression_test
from scorebook.quality.suites import DATA_TESTS
from scorebook.session import create_session
from scorebook.settings import DEFAULT_SETTINGS, Settings
from scorebook.sinks.folders import list_superseded_folders
from scorebook.sinks.warehouse import MART, PRODUCTION, Warehouse
from scorebook.sources import freshness
from scorebook.sources.csv_deliveries import (
    load_deliveries,
    read_csv_files,
    write_as_sources,
)
from scorebook.streaming.feed import BUCKETS_PER_SEASON, CATCH_UP, TriggerConfig

EXIT_CHECK_FAILED = 1
EXIT_BAD_INPUT = 2

Options = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("scorebook").setLevel(logging.INFO)
    try:
        return options.command(options) or 0
    except (ValueError, FileNotFoundError, AnalysisException) as exc:
        print(f"error: {exc}", file=sys.stderr)
        return EXIT_BAD_INPUT


def build(options: Options) -> None:
    """Build all or selected warehouse models and run the data tests."""
    plan = _build(options)
    if options.changed or options.select:
        models = (
            get_downstream_models(options.changed)
            if options.changed
            else get_upstream_models(options.select)
        )
        _output_result(build_selected_models(plan, models), options)
    else:
        _output_result(build_all_models(plan, resume=options.resume), options)


def refresh(options: Options) -> None:
    """Rebuild and test only the mart tables whose sources or settings have changed, and refresh their reports."""
    _output_result(refresh_marts(_build(options), options.now), options)


def backfill(options: Options) -> None:
    """Backfill a range of seasons in the existing marts and refresh the reports. Other seasons are unchanged."""
    _output_result(
        backfill_seasons(_build(options), options.first_season, options.last_season),
        options,
    )


def compare(options: Options) -> None:
    """List the mart rows that differ between a personal schema and production."""
    prod_warehouse = Warehouse(create_session(), options.target)
    dev_warehouse = Warehouse(
        prod_warehouse.spark, options.target, "dev", options.personal_schema
    )
    _output_result(
        compare_warehouses(prod_warehouse, dev_warehouse, options.select), options
    )


def run_tests(options: Options) -> int:
    """Run the data tests against the existing warehouse and list each test's failures."""
    with cached(check_models(_build(options), options.select)) as results_df:
        _output_result(results_df, options)
        return (
            EXIT_CHECK_FAILED
            if options.strict and not results_df.where("status = 'warn'").isEmpty()
            else 0
        )


def export(options: Options) -> None:
    """Export the saved reports as tables from the built marts."""
    _output_result(
        export_reports(_build(options), options.reports, rebuild=options.rebuild),
        options,
    )


def renew(options: Options) -> None:
    """Re-export reports whose marts were replaced since the last export, without reading any source."""
    _output_result(refresh_stale_reports(_warehouse(options)), options)


def query(options: Options) -> None:
    """Query metrics from the sources or from built marts."""
    request = _build_request(options)
    settings = _settings(options)
    if options.source:
        marts = ModelFrames(create_session(), options.source, settings)
    else:
        warehouse = _warehouse(options)
        marts = {name: warehouse.reopen(MART, name) for name in MART_MODELS}
    _output_result(query_metrics(marts, request, settings), options)


def check_freshness(options: Options) -> int:
    """Report the freshness of each source. Exit with status 1 if any source has an error status."""
    report_df = freshness.source_freshness(
        create_session(),
        options.source,
        check_time=options.check_time,
        warn_after_hours=options.warn_after,
        error_after_hours=options.error_after,
    )
    with cached(report_df):
        _output_result(report_df, options)
        return 0 if report_df.where("status = 'error'").isEmpty() else EXIT_CHECK_FAILED


def load_csv(options: Options) -> None:
    """Load a directory of CSV files into typed tables and reconcile the row counts."""
    warehouse = _warehouse(options)
    _output_result(
        load_deliveries(
            warehouse,
            read_csv_files(warehouse.spark, options.folder),
            trim=options.trim,
        ),
        options,
    )
    if options.as_source:
        write_as_sources(warehouse, options.as_source, options.loaded_at)


def run(options: Options) -> None:
    """Run any job by name."""
    job = JOBS[options.job]
    available_kwargs = {
        "target": options.target,
        "settings": _settings(options),
        "run_date": options.run_date,
        "pace": TriggerConfig(options.batches, options.poll_seconds),
        "buckets": options.buckets,
        "seasons": options.seasons,
    }
    job_kwargs = {
        name: value
        for name, value in available_kwargs.items()
        if name in inspect.signature(job).parameters
    }
    _output_result(job(create_session(), options.source, **job_kwargs), options)


def describe(options: Options) -> None:
    """List the jobs, models, metrics, dimensions or saved reports."""
    entries = {
        "jobs": lambda: {
            name: job.__doc__.splitlines()[0] for name, job in JOBS.items()
        },
        "models": lambda: {
            name: f"{model.materialization} in {model.layer}"
            for name, model in MODELS.items()
        },
        "metrics": lambda: {
            name: metric.description for name, metric in METRICS.items()
        },
        "dimensions": lambda: {
            name: DIMENSIONS[name].column
            for name in reachable_dimensions(options.metrics)
        },
        "reports": lambda: {
            name: ", ".join(request.metrics) for name, request in SAVED_REPORTS.items()
        },
    }
    for name, description in entries[options.kind]().items():
        print(f"{name:36}{description}")


def superseded(options: Options) -> None:
    """Print the directories under the target that are no longer referenced by any table."""
    for folder in list_superseded_folders(create_session(), options.target):
        print(folder)


def _build(options: Options) -> Build:
    custom_tests = [expression_test(*args) for args in getattr(options, "rule", [])]
    return Build(
        _warehouse(options),
        options.source,
        _settings(options),
        tests=[*DATA_TESTS, *custom_tests],
    )


def _warehouse(options: Options) -> Warehouse:
    return Warehouse(
        create_session(), options.target, options.environment, options.personal_schema
    )


def _settings(options: Options) -> Settings:
    return Settings(options.run_date, options.featured_team)


def _build_request(options: Options) -> MetricRequest:
    filters = [_parse_filter(*args) for args in options.where]
    if options.where_any:
        filters.append(AnyOf(*(_parse_filter(*args) for args in options.where_any)))
    career_filters = [
        CareerFilter(metric, operator, float(value))
        for metric, operator, value in options.career
    ]
    order_by = [
        f"-{key.removesuffix(':desc')}" if key.endswith(":desc") else key
        for key in options.order_by
    ]
    return MetricRequest(
        options.metrics,
        options.group_by,
        filters,
        order_by,
        options.limit,
        career_filters,
    )


def _parse_filter(dimension: str, operator: str = "", *values: str) -> Filter:
    parsers = {
        str: str,
        date: date.fromisoformat,
        bool: lambda text: {"true": True, "false": False}.get(text.lower()),
    }
    validate_names("dimension", [dimension], DIMENSIONS)
    return Filter(
        dimension, operator, *map(parsers[DIMENSIONS[dimension].value_type], values)
    )


def _output_result(df: DataFrame, options: Options) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    now = datetime.now(UTC)
    source, target, environment, settings, rules, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    source.add_argument("--source", required=True, help="folder with the source tables")
    target.add_argument("--target", required=True, help="folder of the warehouse")
    environment.add_argument("--environment", default=PRODUCTION)
    environment.add_argument(
        "--personal-schema", help="the schema for everything outside prod"
    )
    settings.add_argument(
        "--run-date", type=date.fromisoformat, default=now.date(), help="default: today"
    )
    settings.add_argument("--featured-team", default=DEFAULT_SETTINGS.featured_team)
    rule_help = "MODEL NAME CONDITION: a further data test that no row may break, in SQL; may be repeated"
    rules.add_argument(
        "--rule", nargs=3, action="append", default=[], metavar="WORD", help=rule_help
    )
    output.add_argument(
        "--output", help="write the whole result to this new folder as Parquet"
    )
    output.add_argument(
        "--show", type=int, default=60, help="rows to print when there is no --output"
    )

    parser = argparse.ArgumentParser(
        prog="scorebook", description="A baseball analytics warehouse on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    build_mode = add_command(
        "build", build, source, target, environment, settings, rules, output
    ).add_mutually_exclusive_group()
    build_mode.add_argument(
        "--select",
        nargs="+",
        metavar="MODEL",
        help="only these models and what they read",
    )
    build_mode.add_argument(
        "--changed",
        nargs="+",
        metavar="NAME",
        help="only what depends on these sources or models",
    )
    build_mode.add_argument(
        "--resume",
        action="store_true",
        help="keep the tables that a stopped build finished",
    )

    sub = add_command(
        "refresh", refresh, source, target, environment, settings, rules, output
    )
    sub.add_argument(
        "--now", type=datetime.fromisoformat, default=now, help="UTC; default: now"
    )

    sub = add_command(
        "backfill", backfill, source, target, environment, settings, output
    )
    sub.add_argument("first_season", type=int)
    sub.add_argument("last_season", type=int)

    sub = add_command("compare", compare, target, output)
    sub.add_argument("--personal-schema", required=True)
    sub.add_argument(
        "--select", nargs="+", choices=GRAINS, default=list(GRAINS), metavar="MODEL"
    )

    sub = add_command(
        "test", run_tests, source, target, environment, settings, rules, output
    )
    sub.add_argument(
        "--select", nargs="+", choices=MODELS, default=list(MODELS), metavar="MODEL"
    )
    sub.add_argument(
        "--strict",
        action="store_true",
        help="exit with status 1 if a test has failures",
    )

    sub = add_command("export", export, source, target, environment, settings, output)
    sub.add_argument("reports", nargs="*", help="default: all")
    sub.add_argument(
        "--rebuild",
        action="store_true",
        help="replace the marts first, even if they are built",
    )

    add_command("renew", renew, target, environment, output)

    sub = add_command("query", query, environment, settings, output)
    sub.add_argument("metrics", nargs="+")
    input_group = sub.add_mutually_exclusive_group(required=True)
    input_group.add_argument(
        "--source", help="compute the marts from the source tables in this folder"
    )
    input_group.add_argument(
        "--target", help="read the marts that were built in this folder"
    )
    sub.add_argument("--group-by", nargs="+", default=[], metavar="DIMENSION")
    where_help = f"DIMENSION TEST [VALUE ...], where TEST is one of: {' '.join(OPERATORS)}; may be repeated"
    sub.add_argument(
        "--where",
        nargs="+",
        action="append",
        default=[],
        metavar="WORD",
        help=where_help,
    )
    where_any_help = "like --where, but only one of these must hold"
    sub.add_argument(
        "--where-any",
        nargs="+",
        action="append",
        default=[],
        metavar="WORD",
        help=where_any_help,
    )
    career_help = "METRIC TEST NUMBER: count only the players whose career passes; may be repeated"
    sub.add_argument(
        "--career",
        nargs=3,
        action="append",
        default=[],
        metavar="WORD",
        help=career_help,
    )
    sub.add_argument("--order-by", nargs="+", default=[], metavar="NAME[:desc]")
    sub.add_argument("--limit", type=int)

    sub = add_command("freshness", check_freshness, source, output)
    sub.add_argument(
        "--check-time",
        type=datetime.fromisoformat,
        default=now,
        help="UTC; default: now",
    )
    sub.add_argument(
        "--warn-after", type=float, default=freshness.WARN_AFTER_HOURS, metavar="HOURS"
    )
    sub.add_argument(
        "--error-after",
        type=float,
        default=freshness.ERROR_AFTER_HOURS,
        metavar="HOURS",
    )

    sub = add_command("load-csv", load_csv, target, environment, output)
    sub.add_argument("folder", help="folder with files named <source>*.csv")
    sub.add_argument(
        "--trim", action="store_true", help="strip spaces from both ends of each value"
    )
    sub.add_argument(
        "--as-source",
        metavar="FOLDER",
        help="also write the loaded rows as a new source folder",
    )
    sub.add_argument(
        "--loaded-at",
        type=datetime.fromisoformat,
        default=now,
        help="for --as-source; default: now",
    )

    sub = add_command("run", run, source, settings, output)
    sub.add_argument("job", choices=JOBS, metavar="job", help="see: list jobs")
    sub.add_argument(
        "--target",
        help="folder for the job's tables; a job that keeps state resumes from it",
    )
    sub.add_argument(
        "--batches",
        type=int,
        default=CATCH_UP.batches,
        help="for a stream: batches to catch up in",
    )
    sub.add_argument(
        "--poll-seconds",
        type=int,
        help="for a stream: keep running and look for files this often",
    )
    sub.add_argument(
        "--buckets",
        type=int,
        default=BUCKETS_PER_SEASON,
        help="for a new stream: buckets per season",
    )
    sub.add_argument(
        "--seasons",
        type=int,
        nargs="+",
        help="for the latest box scores: replace only these years",
    )

    sub = add_command("list", describe)
    sub.add_argument(
        "kind", choices=["jobs", "models", "metrics", "dimensions", "reports"]
    )
    sub.add_argument(
        "--metrics",
        nargs="+",
        default=[],
        help="only the dimensions that these metrics can reach",
    )

    add_command("superseded", superseded, target)
    return parser
