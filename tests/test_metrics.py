"""Tests for metric queries and request validation."""

from datetime import date

import pytest

from scorebook.metrics.definitions import DIMENSIONS, FACTS, MART_MODELS, METRICS
from scorebook.metrics.query import query_metrics
from scorebook.metrics.request import (
    AnyOf,
    CareerFilter,
    Filter,
    InvalidRequest,
    MetricRequest,
    reachable_dimensions,
)
from scorebook.models.registry import ModelFrames
from scorebook.operators.frames import materialize
from tests.support import (
    make_game_line,
    make_player,
    collect_sorted_rows,
    salary,
    write_sources,
)


@pytest.fixture(scope="module")
def ask(spark, tmp_path_factory):
    source_dir = write_sources(
        tmp_path_factory.mktemp("metrics"),
        raw_players=[make_player("P1", "Pitcher"), make_player("P2", "Catcher")],
        raw_salaries=[
            salary("P1", 1, 2010),
            salary("P1", 10, 2022),
            salary("P2", 100, 2024),
            salary("P9", 1000, None),
        ],
        raw_game_stats=[
            make_game_line("P1", date(2022, 5, 1), win=3, loss=2),
            make_game_line("P2", date(2023, 5, 1), home_runs=4),
            make_game_line("P8", None, home_runs=7, win=1),
        ],
        raw_teams=[{"team_id": "TEAM1", "league": "National"}],
    )
    frames = ModelFrames(spark, source_dir)
    marts = {name: materialize(frames[name]) for name in MART_MODELS}
    return lambda *args, **kwargs: query_metrics(marts, MetricRequest(*args, **kwargs))


def season_start_date(year):
    return date(year, 1, 1)


def test_cross_fact_join_is_null_safe(ask):
    result = ask(
        ["total_salary", "total_home_runs", "win_loss_ratio"], ["player__position"]
    )
    assert result.columns == [
        "position",
        "total_salary",
        "total_home_runs",
        "win_loss_ratio",
    ]
    assert collect_sorted_rows(result) == [
        (None, 1000, 7, None),
        ("Catcher", 100, 4, None),
        ("Pitcher", 11, 0, 1.5),
    ]


def test_group_missing_from_fact_has_zero_totals_and_null_averages(ask):
    result = ask(
        ["total_salary", "average_salary", "total_wins"],
        ["player"],
        [Filter("player", "=", "P8")],
    )
    assert collect_sorted_rows(result) == [("P8", 0, None, 1)]


@pytest.mark.parametrize(
    ("condition", "total"),
    [
        (Filter("player__is_pitcher", "=", True), 11),
        (Filter("player__position", "!=", "Pitcher"), 100),
        (Filter("player__position", "is_null"), 1000),
        (Filter("player__full_name", "like", "%2"), 100),
        (Filter("player", "in", "P2", "P9"), 1100),
        (Filter("player_salary__league", "not_in", "National"), 0),
        (Filter("metric_time", ">=", season_start_date(2022)), 110),
        (AnyOf(Filter("player", "=", "P2"), Filter("metric_time", "is_null")), 1100),
        (
            AnyOf(
                Filter("player__position", "=", "Catcher"),
                Filter("metric_time", "<", season_start_date(2022)),
            ),
            101,
        ),
    ],
)
def test_filters(ask, condition, total):
    assert collect_sorted_rows(ask(["total_salary"], where=[condition])) == [(total,)]


@pytest.mark.parametrize(
    ("careers", "totals"),
    [
        ([CareerFilter("total_home_runs", ">=", 4)], (100, 1)),
        ([CareerFilter("total_home_runs", "=", 0)], (11, 3)),
        (
            [
                CareerFilter("total_home_runs", ">=", 4),
                CareerFilter("max_salary", ">", 0),
            ],
            (100, 0),
        ),
    ],
)
def test_career_filters_apply_across_facts(ask, careers, totals):
    assert collect_sorted_rows(
        ask(["total_salary", "total_wins"], careers=careers)
    ) == [totals]


def test_where_filters_do_not_affect_career_aggregates(ask):
    before_2022 = Filter("metric_time", "<", season_start_date(2022))
    assert collect_sorted_rows(
        ask(
            ["total_salary"],
            where=[before_2022],
            careers=[CareerFilter("total_wins", ">", 0)],
        )
    ) == [(1,)]


def test_time_filter_selects_years_without_truncating_running_total(ask):
    since_2021 = Filter("metric_time__year", ">=", season_start_date(2021))
    result = ask(
        ["total_salary", "cumulative_salary", "cumulative_home_runs"],
        ["metric_time"],
        [since_2021],
    )
    assert collect_sorted_rows(result) == [
        (season_start_date(2021), 0, 1, None),
        (season_start_date(2022), 10, 11, 0),
        (season_start_date(2023), 0, 11, 4),
        (season_start_date(2024), 100, 111, 4),
        (season_start_date(2025), 0, 111, 4),
    ]


def test_cumulative_metric_without_time_dimension_returns_grand_total(ask):
    assert collect_sorted_rows(ask(["cumulative_salary"])) == [(1111,)]


def test_order_and_limit(ask):
    result = ask(["total_salary"], ["player"], order_by=["-total_salary"], limit=2)
    assert [tuple(row) for row in result.collect()] == [("P9", 1000), ("P2", 100)]


def test_ambiguous_dimensions_keep_qualified_names(ask):
    dimensions = ["player__position", "player_salary__position"]
    assert ask(["max_salary"], [*dimensions, "metric_time"]).columns == [
        *dimensions,
        "season_date",
        "max_salary",
    ]


@pytest.mark.parametrize("facts", [FACTS[:1], FACTS[1:], FACTS])
def test_metrics_can_be_grouped_by_all_reachable_dimensions(ask, facts):
    metrics = [name for name, metric in METRICS.items() if metric.fact in facts]
    dimensions = reachable_dimensions(metrics)
    result = ask(metrics, dimensions)
    assert (
        len(set(result.columns)) == len(dimensions) + len(metrics) and result.collect()
    )


def test_definitions_are_complete():
    assert len(METRICS) == 24
    assert set(
        reachable_dimensions(["total_salary"]) + reachable_dimensions(["total_hits"])
    ) == set(DIMENSIONS)


@pytest.mark.parametrize(
    ("make", "message"),
    [
        (lambda: MetricRequest([]), "at least one"),
        (lambda: MetricRequest("total_hits"), "list of names"),
        (lambda: MetricRequest(["total_salry"]), "Did you mean 'total_salary'"),
        (lambda: MetricRequest(["total_hits", "total_hits"]), "more than once"),
        (
            lambda: MetricRequest(["total_hits"], ["metric_time__month"]),
            "Unknown dimension",
        ),
        (
            lambda: MetricRequest(
                ["total_salary", "total_hits"], ["player_salary__league"]
            ),
            "cannot be reached",
        ),
        (
            lambda: MetricRequest(
                ["total_hits"], where=[Filter("player_salary__league", "is_null")]
            ),
            "be reached",
        ),
        (
            lambda: MetricRequest(["total_hits"], order_by=["total_runs"]),
            "Unknown sort key",
        ),
        (lambda: MetricRequest(["total_hits"], limit=3), "needs an order"),
        (
            lambda: MetricRequest(
                ["cumulative_salary"],
                where=[Filter("metric_time", "=", season_start_date(2022))],
            ),
            "Group by",
        ),
        (lambda: Filter("player", "~", "P1"), "Unknown test"),
        (lambda: Filter("player", "=", "P1", "P2"), "cannot take 2"),
        (lambda: Filter("player__is_pitcher", "=", "yes"), "type bool"),
        (lambda: Filter("player__is_pitcher", "like", True), "not text"),
        (AnyOf, "at least one filter"),
        (
            lambda: MetricRequest(
                ["total_hits"], where=[AnyOf(Filter("player_salary", "is_null"))]
            ),
            "be reached",
        ),
        (lambda: CareerFilter("total_hits", "like", 1), "Unknown comparison"),
        (lambda: CareerFilter("total_hits", ">", "1"), "with a number"),
    ],
)
def test_invalid_requests_are_rejected(make, message):
    with pytest.raises(InvalidRequest, match=message):
        make()
