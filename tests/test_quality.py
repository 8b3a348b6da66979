"""Tests for data quality audit tables, source freshness and null rate drift."""

from datetime import date, datetime, timedelta, timezone
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from scorebook.quality.audits import dq_orphan_players
from scorebook.quality.drift import dq_null_rate_drift, evaluate_drift
from scorebook.quality.runs import dq_box_score_rules, dq_staging_tests
from scorebook.session import create_local_df
from scorebook.sinks.folders import TableFolder
from scorebook.sources.freshness import source_freshness
from tests.support import make_game_line, make_player, collect_sorted_rows, salary


def test_failures_are_stored_per_test_and_cleared_by_clean_run(spark, sources, target):
    players = [
        make_player("P1"),
        make_player("P1"),
        make_player(None),
        make_player("P2", "SS"),
        make_player("P3", "SS"),
        make_player("P4", None),
    ]
    results_df = dq_staging_tests(
        spark,
        sources(raw_players=players, raw_salaries=[salary("p1", 7)] * 2),
        target=target,
    )
    assert collect_sorted_rows(results_df.where("status = 'warn'").drop("status")) == [
        ("stg_players", "accepted_values", "position", 1),
        ("stg_players", "not_null", "player_id", 1),
        ("stg_players", "not_null", "position", 1),
        ("stg_players", "not_null", "position_abbreviation", 1),
        ("stg_players", "unique", "player_id", 1),
        ("stg_salaries", "relationships", "player_id", 2),
    ]
    assert collect_sorted_rows(spark.table("audit.unique_stg_players_player_id")) == [
        ("P1", 2)
    ]
    assert collect_sorted_rows(
        spark.table("audit.accepted_values_stg_players_position"), "player_id"
    ) == [("P2",), ("P3",)]
    assert (
        collect_sorted_rows(
            spark.table("audit.relationships_stg_salaries_player_id"),
            "player_id",
            "salary",
        )
        == [("p1", 7)] * 2
    )
    assert spark.table("audit.not_null_stg_teams_team_id").isEmpty()

    assert (
        dq_staging_tests(spark, sources(raw_players=[make_player()]), target=target)
        .where("status = 'warn'")
        .isEmpty()
    )
    assert spark.table("audit.unique_stg_players_player_id").isEmpty()


def test_custom_rules_are_applied_and_null_results_pass(spark, sources, target):
    source_dir = sources(
        raw_game_stats=[
            make_game_line("P1", runs=9, rbi=9),
            make_game_line("P2", runs=None, rbi=9),
            make_game_line("P3"),
        ]
    )
    rules = {"few_runs": "runs < 5", "few_rbi": F.col("rbi") < 5}
    violations_df = dq_box_score_rules(spark, source_dir, rules=rules, target=target)
    assert collect_sorted_rows(violations_df, "rule_name", "player_id") == [
        ("few_rbi", "P1"),
        ("few_rbi", "P2"),
        ("few_runs", "P1"),
    ]
    audit_df = spark.table("audit.rule_box_score_few_runs")
    assert len(audit_df.columns) == 21 and collect_sorted_rows(
        audit_df, "player_id", "runs"
    ) == [("P1", 9)]


def test_orphaned_rows_from_both_sources_are_stored(spark, sources, target):
    source_dir = sources(
        raw_players=[make_player("P1"), make_player(None)],
        raw_game_stats=[
            make_game_line("P1"),
            make_game_line("P1 "),
            make_game_line(None),
        ],
        raw_salaries=[salary("p1")],
    )
    dq_orphan_players(spark, source_dir, target=target)
    assert collect_sorted_rows(
        spark.table("audit.orphans_raw_game_stats"), "player_id"
    ) == [("P1 ",)]
    assert collect_sorted_rows(
        spark.table("audit.orphans_raw_salaries"), "player_id"
    ) == [("p1",)]


def test_freshness_thresholds_are_inclusive_and_empty_source_is_error(spark, sources):
    noon = datetime(2024, 3, 10, 12)
    source_dir = sources(
        raw_game_stats=[make_game_line(loaded_at=noon - timedelta(hours=2))],
        raw_players=[make_player(loaded_at=noon - timedelta(hours=2, microseconds=1))],
        raw_salaries=[salary(loaded_at=noon - timedelta(hours=3, microseconds=1))],
    )
    tz_aware_check_time = datetime(2024, 3, 10, 14, tzinfo=timezone(timedelta(hours=2)))
    report_df = source_freshness(
        spark,
        source_dir,
        check_time=tz_aware_check_time,
        warn_after_hours=2,
        error_after_hours=3,
    )
    assert [
        status for _, status in collect_sorted_rows(report_df, "source_table", "status")
    ] == ["pass", "warn", "error", "error"]
    with pytest.raises(ValueError):
        source_freshness(spark, source_dir, warn_after_hours=4, error_after_hours=3)


def test_drift_warns_on_all_null_column_but_not_on_single_null(spark, sources):
    june_row = make_game_line(rbi=None, loaded_at=datetime(2024, 6, 1))
    drift_df = dq_null_rate_drift(
        spark,
        sources(
            raw_game_stats=[make_game_line()] * 50
            + [june_row] * 20
            + [june_row | {"hits": None}]
        ),
    )
    warning_rows = collect_sorted_rows(
        drift_df.where("status = 'warn'"),
        "column_name",
        "load_month",
        "null_count",
        "expected_nulls",
    )
    assert warning_rows == [("rbi", date(2024, 6, 1), 21, 0.0)]


@pytest.mark.parametrize("rows", [20_000, 20_000_000, 20_000_000_000])
def test_drift_status_is_independent_of_table_size(spark, rows):
    nulls_per_thousand = {"slight": (100, 101), "steep": (100, 150)}
    counts = [
        ("source", name, date(2024, month, 1), rows, rows * null_rate // 1000)
        for name, monthly_rates in nulls_per_thousand.items()
        for month, null_rate in enumerate(monthly_rates, 1)
    ]
    schema = "source_table string, column_name string, load_month date, row_count bigint, null_count bigint"
    warnings_df = evaluate_drift(create_local_df(spark, counts, schema)).where(
        "status = 'warn'"
    )
    assert collect_sorted_rows(warnings_df, "column_name", "load_month") == [
        ("steep", date(2024, 2, 1))
    ]


def test_staging_tests_cap_codegen_method_size_at_jit_limit(spark, sources, target):
    config_key = "spark.sql.codegen.hugeMethodLimit"
    original_write = TableFolder.write
    limits = []

    def spy_on_write(folder, *args, **kwargs):
        limits.append(int(spark.conf.get(config_key)))
        return original_write(folder, *args, **kwargs)

    original_limit = spark.conf.get(config_key)
    with patch.object(TableFolder, "write", spy_on_write):
        dq_staging_tests(
            spark, sources(raw_game_stats=[make_game_line()]), target=target
        )
    assert max(limits) <= 8000
    assert spark.conf.get(config_key) == original_limit
