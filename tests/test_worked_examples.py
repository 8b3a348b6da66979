"""Audit and analysis jobs on small datasets with hand-calculated expected results."""

from datetime import date, datetime
from decimal import Decimal

from scorebook.jobs import JOBS
from scorebook.quality.runs import run_data_tests, screen_models
from scorebook.quality.suites import DATA_TESTS
from scorebook.session import create_local_df
from scorebook.sinks.warehouse import Warehouse
from tests.support import (
    DEFAULT_LOADED_AT,
    assert_same_rows,
    make_game_line,
    make_player,
    collect_sorted_rows,
    salary,
)

AUGUST_TIMESTAMP = datetime(2024, 8, 1)


def collect_warnings(results_df):
    return collect_sorted_rows(results_df.where("status = 'warn'").drop("status"))


def test_orphan_is_matched_only_when_candidate_id_is_unique(spark, sources):
    source_dir = sources(
        raw_players=[make_player("P1"), make_player("P2"), make_player("p2")],
        raw_game_stats=[
            make_game_line("P1"),
            make_game_line("p1 "),
            make_game_line(" P2"),
            make_game_line(None),
        ],
        raw_salaries=[salary("p1 "), salary("P9")],
    )
    matches_df = JOBS["dq_orphan_matches"](spark, source_dir)
    assert collect_sorted_rows(matches_df) == [
        (" P2", 1, 2, None),
        ("P9", 1, 0, None),
        ("p1 ", 2, 1, "P1"),
    ]


def test_redelivery_impact_counts_superseded_and_duplicate_lines(spark, sources):
    original = make_game_line(at_bats=4, hits=1, home_runs=None)
    correction = make_game_line(
        at_bats=5, hits=2, home_runs=1, loaded_at=AUGUST_TIMESTAMP
    )
    source_dir = sources(
        raw_game_stats=[
            original,
            original,
            correction,
            correction,
            make_game_line("P2", at_bats=9),
        ]
    )
    assert collect_sorted_rows(JOBS["dq_redelivery_impact"](spark, source_dir)) == [
        ("P1", 2024, 3, 13, 4, 1)
    ]


def test_register_drift_compares_latest_record_from_each_source(spark, sources):
    players = [
        make_player("P1", "Catcher", weight=200),
        make_player("P1", "Shortstop", loaded_at=AUGUST_TIMESTAMP),
        make_player("P2"),
    ]
    changes = [
        make_player("P1", "Shortstop", change_id=2, changed_at=DEFAULT_LOADED_AT),
        make_player(
            "P1", "Pitcher", weight=210, change_id=1, changed_at=AUGUST_TIMESTAMP
        ),
        make_player("P2", change_id=3, changed_at=DEFAULT_LOADED_AT),
    ]
    drift_df = JOBS["dq_register_drift"](
        spark, sources(raw_players=players, player_changes=changes)
    )
    assert collect_sorted_rows(drift_df) == [
        ("P1", "position", "Shortstop", "Pitcher"),
        ("P1", "weight", None, "210"),
    ]


def test_dimension_values_count_the_rows_of_their_own_mart(spark, sources):
    players = [make_player("P1", "Pitcher"), make_player("P2"), make_player("P3")]
    source_dir = sources(
        raw_players=players,
        raw_salaries=[salary("P1"), salary("P1", year=2023), salary("P9")],
    )
    values_df = JOBS["metric_dimension_values"](spark, source_dir).where(
        "endswith(dimension, '__position')"
    )
    assert collect_sorted_rows(values_df) == [
        ("player__position", "Catcher", 2),
        ("player__position", "Pitcher", 1),
        ("player_salary__position", None, 1),
        ("player_salary__position", "Pitcher", 2),
    ]


def test_mart_changes_report_rows_added_or_changed_by_later_loads(spark, sources):
    source_dir = sources(
        raw_players=[make_player("P1"), make_player("P2", loaded_at=AUGUST_TIMESTAMP)],
        raw_game_stats=[
            make_game_line(runs=1),
            make_game_line(runs=2, loaded_at=AUGUST_TIMESTAMP),
            make_game_line(game_date=date(2023, 5, 1)),
        ],
        raw_salaries=[salary(), salary(year=2025, loaded_at=AUGUST_TIMESTAMP)],
    )
    assert collect_sorted_rows(JOBS["mart_changes_since_load"](spark, source_dir)) == [
        ("dim_roster", "P2", None, "added", 0, 1, None),
        ("fct_player_salaries", "P1", 2025, "added", 0, 1, None),
        ("player_performance_analysis", "P1", 2024, "changed", 1, 1, "total_runs"),
    ]


def test_null_game_dates_fail_intermediate_data_tests(spark, sources):
    null_date_line = make_game_line(game_date=None, innings_pitched=5)
    lines = [
        null_date_line,
        null_date_line,
        make_game_line(innings_pitched=7),
        make_game_line("P9", None, innings_pitched=1),
    ]
    results_df = JOBS["dq_intermediate_tests"](
        spark, sources(raw_game_stats=lines, raw_players=[make_player("P1", "Pitcher")])
    )
    assert collect_warnings(results_df) == [
        ("int_pitcher_performance_trends", "not_null", "game_date", 2),
        ("int_player_value_analysis", "not_null", "year", 1),
    ]
    failures_df = spark.table("audit.not_null_int_pitcher_performance_trends_game_date")
    assert (
        collect_sorted_rows(failures_df, "full_name", "innings_pitched")
        == [("Test P1", 5)] * 2
    )


def test_each_intermediate_data_test_detects_invalid_rows(spark, target):
    model_name = "int_pitcher_performance_trends"
    game_date = date(2024, 5, 1)
    outings = [
        ("P1", game_date, 1),
        (None, game_date, 0),
        ("P9", game_date, 0),
        ("P9", game_date, 0),
        ("P1", None, 2),
        ("P1", game_date, 2),
    ]
    model_dfs = {
        model_name: create_local_df(
            spark, outings, "player_id string, game_date date, quality_start int"
        ),
        "stg_players": create_local_df(
            spark, [("P1",), ("P1",), (None,)], "player_id string"
        ),
    }
    tests = [test for test in DATA_TESTS if test.model == model_name]
    results_df = run_data_tests(
        Warehouse(spark, target),
        model_dfs,
        tests,
        screen_models(spark, model_dfs, tests, [model_name]),
    )
    assert collect_warnings(results_df.drop("model_name")) == [
        ("accepted_values", "quality_start", 1),
        ("not_null", "game_date", 1),
        ("not_null", "player_id", 1),
        ("relationships", "player_id", 2),
    ]


def test_trade_orphan_and_null_key_contract_fail_mart_data_tests(spark, sources):
    salaries = [salary("P1"), salary("P1", team_id="TEAM2"), salary("P9"), salary(None)]
    source_dir = sources(
        raw_players=[make_player("P1")],
        raw_salaries=salaries,
        raw_game_stats=[make_game_line()],
    )
    assert collect_warnings(JOBS["dq_mart_tests"](spark, source_dir)) == [
        ("fct_player_salaries", "not_null", "player_id", 1),
        ("fct_player_salaries", "not_null", "player_salary_id", 1),
        ("fct_player_salaries", "relationships", "player_id", 1),
        ("fct_player_salaries", "unique", "player_salary_id", 1),
        ("player_performance_analysis", "unique", "player_season_id", 1),
    ]


def test_duplicate_player_doubles_salary_and_hits(spark, sources):
    source_dir = sources(
        raw_players=[make_player("P1"), make_player("P1"), make_player("P2")],
        raw_salaries=[salary("P1", 10), salary("P2", 7, 2023)],
        raw_game_stats=[
            make_game_line("P1", hits=3),
            make_game_line("P2", date(2023, 5, 1), hits=2),
        ],
    )
    reconciliation_df = JOBS["dq_mart_reconciliation"](spark, source_dir)
    assert collect_sorted_rows(reconciliation_df) == [
        (2023, 7, 7, 2, 2, True),
        (2024, 10, 20, 3, 6, False),
    ]


def test_name_collisions_are_reported_only_for_overlapping_years(spark, sources):
    source_dir = sources(
        raw_players=[
            make_player(player_id, last_name="Twin")
            for player_id in ("P1", "P1", "P2", "P3")
        ],
        raw_game_stats=[make_game_line("P1"), make_game_line("P3", date(2023, 5, 1))],
        raw_salaries=[salary("P1"), salary("P2")],
    )
    assert collect_sorted_rows(JOBS["dq_namesake_collisions"](spark, source_dir)) == [
        ("Test Twin", 2024, 2, "P1", "P2")
    ]


def test_rollup_counts_traded_player_once_and_distinguishes_subtotals_from_nulls(
    spark, sources
):
    source_dir = sources(
        raw_teams=[{"team_id": "TEAM1", "league": "National", "division": "East"}],
        raw_salaries=[
            salary("P1", 10),
            salary("P2", None),
            salary("P1", 5, team_id="TEAM9"),
        ],
    )
    assert collect_sorted_rows(JOBS["payroll_rollup"](spark, source_dir)) == [
        (0, None, None, None, None, 3, 2, 15),
        (1, 2024, None, None, None, 3, 2, 15),
        (2, 2024, None, None, None, 1, 1, 5),
        (2, 2024, "National", None, None, 2, 2, 10),
        (3, 2024, None, None, None, 1, 1, 5),
        (3, 2024, "National", "East", None, 2, 2, 10),
        (4, 2024, None, None, "TEAM9", 1, 1, 5),
        (4, 2024, "National", "East", "TEAM1", 2, 2, 10),
    ]


def test_traded_pitcher_wins_count_for_both_teams(spark, sources):
    source_dir = sources(
        raw_players=[
            make_player("P1", "Pitcher"),
            make_player("P1", "Pitcher"),
            make_player("P2"),
        ],
        raw_salaries=[
            salary("P1", 60),
            salary("P2", 40),
            salary("P1", 30, team_id="TEAM2"),
            salary("P2", 9, 2023),
        ],
        raw_game_stats=[
            make_game_line("P1", win=1),
            make_game_line("P1", win=1),
            make_game_line("P2", home_runs=3),
        ],
    )
    assert collect_sorted_rows(JOBS["team_payroll_efficiency"](spark, source_dir)) == [
        ("TEAM1", 2023, 9, 0, 1, 0, 0, None),
        ("TEAM1", 2024, 100, 60, 2, 2, 3, 50.0),
        ("TEAM2", 2024, 30, 30, 1, 2, 0, 15.0),
    ]


def test_pitcher_form_uses_five_outing_window_and_resets_each_season(spark, sources):
    outings = [
        make_game_line(
            game_date=date(2023, 5, 2 * n), innings_pitched=3, earned_runs=6 * (n == 1)
        )
        for n in range(1, 7)
    ]
    doubleheader = [
        make_game_line(innings_pitched=4.5, earned_runs=1),
        make_game_line(innings_pitched=4.5, earned_runs=None),
    ]
    source_dir = sources(
        raw_players=[make_player("P1", "Pitcher")],
        raw_game_stats=outings + doubleheader,
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            JOBS["pitcher_season_to_date_form"](spark, source_dir)
        )[4:]
    ] == [
        (date(2023, 5, 10), Decimal(15), 3.6, 3.6, 2),
        (date(2023, 5, 12), Decimal(18), 3.0, 0.0, 2),
        (date(2024, 5, 1), Decimal(9), 1.0, 1.0, None),
    ]


def test_aging_curve_pairs_only_consecutive_qualifying_seasons(spark, sources):
    seasons_by_player = {
        "P1": {2023: (40, 10, 2), 2024: (50, 20, 5)},
        "P2": {2021: (40, 40, 0), 2023: (100, 35, 5), 2024: (30, 6, 0)},
        "P3": {2023: (29, 29, 0), 2024: (90, 0, 0)},
    }
    lines = [
        make_game_line(
            player_id, date(year, 5, 1), at_bats=at_bats, hits=hits, home_runs=home_runs
        )
        for player_id, stats_by_year in seasons_by_player.items()
        for year, (at_bats, hits, home_runs) in stats_by_year.items()
    ]
    source_dir = sources(
        raw_game_stats=lines,
        raw_players=[
            make_player(player_id, birth_date=date(1994, 12, 1))
            for player_id in seasons_by_player
        ],
    )
    assert_same_rows(
        JOBS["batting_aging_curve"](spark, source_dir).collect(),
        [(30, 2, 0.3, 0.3, 0.05, 0.05)],
    )
