"""Tests for deriving model row counts and relationship test results from a single per-player aggregation."""

import pytest

from scorebook.quality.census import count_player_rows
from scorebook.quality.checks import NOT_NULL, RELATIONSHIPS, DataTest
from scorebook.quality.runs import run_data_tests, screen_models
from scorebook.session import configured, create_local_df
from scorebook.sinks.warehouse import Warehouse
from tests.support import NO_BROADCAST, collect_sorted_rows

DATA_TESTS = (
    DataTest("lines", RELATIONSHIPS, "player_id", parent="register"),
    DataTest("lines", RELATIONSHIPS, "team_id", parent="teams"),
    DataTest("lines", NOT_NULL, "team_id"),
    DataTest("pay", RELATIONSHIPS, "player_id", parent="roster"),
)


@pytest.fixture
def frames(spark):
    lines = [
        ("P1", "T1"),
        ("P1", "T9"),
        (None, "T1"),
        ("p1", "T1"),
        ("p1", "T1"),
        ("", None),
    ]
    return {
        "lines": create_local_df(spark, lines, "player_id string, team_id string"),
        "register": create_local_df(
            spark, [("P1",), ("P1",), ("P2",), (None,)], "player_id string"
        ),
        "teams": create_local_df(spark, [("T1",), (None,)], "team_id string"),
        "pay": create_local_df(spark, [("P1",), (None,)], "player_id string"),
        "roster": create_local_df(spark, [], "player_id string"),
    }


def test_counts_include_duplicates_and_nulls_and_check_each_models_parent(frames):
    player_counts = count_player_rows(frames, DATA_TESTS, {})
    assert collect_sorted_rows(player_counts.sizes()) == [
        ("lines", 6, 3),
        ("pay", 2, 1),
        ("register", 4, 2),
        ("teams", 2, 0),
    ]
    assert collect_sorted_rows(player_counts.unknown_players("lines")) == [
        ("",),
        ("p1",),
    ]
    assert collect_sorted_rows(player_counts.unknown_players("pay")) == [("P1",)]


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST])
@pytest.mark.parametrize("costly", [[], ["lines"]])
def test_failing_rows_are_stored_once_per_failed_test(
    spark, frames, target, costly, settings
):
    with configured(spark, settings):
        screened = screen_models(spark, frames, DATA_TESTS, costly)
        run_data_tests(
            Warehouse(spark, target),
            frames,
            DATA_TESTS,
            screened,
            census=count_player_rows(frames, DATA_TESTS, screened),
        )
    assert [
        collect_sorted_rows(spark.table(f"audit.{test.name}")) for test in DATA_TESTS
    ] == [
        [("", None), ("p1", "T1"), ("p1", "T1")],
        [("P1", "T9")],
        [("", None)],
        [("P1",)],
    ]
