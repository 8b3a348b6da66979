"""Tests for which tables a refresh rebuilds, based on source changes, settings and elapsed time."""

from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from scorebook.metrics.reports import (
    batting_trends_by_season,
    salary_by_league_and_season,
)
from scorebook.models.registry import MODELS
from scorebook.plans.refresh import Provenance, refresh_reason, warehouse_refresh
from scorebook.settings import Settings
from tests.support import (
    assert_table_matches_sql,
    append_source_file,
    make_game_line,
    make_player,
    collect_sorted_rows,
    salary,
    write_table,
)

REFRESH_TIMESTAMP = datetime(2024, 10, 1, 6)
RECORDED_PROVENANCE = Provenance(
    "dim_roster", REFRESH_TIMESTAMP, "first folder", "settings", ["players", "teams"]
)


@pytest.mark.parametrize(
    ("hours", "changes", "reason"),
    [
        (99, {}, "up_to_date"),
        (99, {"sources": ["more players", "teams"]}, "waiting_for_sources"),
        (11, {"sources": ["more players", "more teams"]}, "too_soon"),
        (12, {"sources": ["more players", "more teams"]}, "sources_changed"),
        (0, {"settings": "others"}, "settings_changed"),
        (0, {"location": "second folder"}, "not_recorded"),
        (0, {"location": None}, "not_recorded"),
    ],
)
def test_roster_refresh_waits_for_twelve_hours_and_both_source_updates(
    hours, changes, reason
):
    current = replace(
        RECORDED_PROVENANCE,
        built_at=REFRESH_TIMESTAMP + timedelta(hours=hours),
        **changes,
    )
    assert refresh_reason(MODELS["dim_roster"], RECORDED_PROVENANCE, current) == reason


def test_only_tables_with_changed_sources_or_settings_are_rebuilt(
    spark, sources, target
):
    source_dir = sources(
        raw_game_stats=[make_game_line()],
        raw_players=[make_player()],
        raw_salaries=[salary()],
    )

    def run_refresh(**kwargs):
        summary_df = warehouse_refresh(spark, source_dir, target=target, **kwargs)
        return {
            row.model_name: row.reason for row in summary_df.collect() if row.rebuilt
        }

    assert len(run_refresh()) == 5
    files_before = sorted(Path(target).rglob("*"))
    assert run_refresh() == {}
    assert sorted(Path(target).rglob("*")) == files_before

    append_source_file(
        source_dir,
        "raw_game_stats",
        [make_game_line(hits=3, loaded_at=datetime(2020, 1, 1))],
    )
    assert run_refresh(settings=Settings(date(2024, 10, 2))) == {
        "player_performance_analysis": "sources_changed",
        "time_spine_daily": "settings_changed",
    }
    assert_table_matches_sql(
        spark.table("mart.player_performance_analysis"),
        source_dir,
        "player_performance_analysis",
    )


def test_overwritten_source_file_triggers_rebuild_tests_and_report_refresh(
    spark, sources, target
):
    source_dir = sources(
        raw_players=[make_player()], raw_salaries=[salary(amount=1_000_000)]
    )
    warehouse_refresh(spark, source_dir, target=target)
    salary_by_league_and_season(spark, source_dir, target=target)
    assert spark.table("audit.not_null_fct_player_salaries_salary").isEmpty()

    corrected_rows = [salary(amount=9_000_000), salary("P1", None, 2023)]
    write_table(
        Path(source_dir, "raw_salaries.parquet", "part-0.parquet"),
        "raw_salaries",
        corrected_rows,
    )
    summary_df = warehouse_refresh(spark, source_dir, target=target).where(
        "model_name = 'fct_player_salaries'"
    )
    assert collect_sorted_rows(summary_df, "reason", "tests_warned") == [
        ("sources_changed", 2)
    ]
    assert collect_sorted_rows(
        spark.table("audit.not_null_fct_player_salaries_salary"), "year"
    ) == [(2023,)]
    assert collect_sorted_rows(
        spark.table("mart.salary_by_league_and_season"), "total_salary_millions"
    ) == [(0.0,), (9.0,)]
    assert not Path(target, "mart", batting_trends_by_season.__name__).exists()
