"""Tests for refreshing exported reports using only the published marts."""

from pathlib import Path

import pytest

from scorebook.cli import main
from scorebook.metrics.reports import SAVED_REPORTS, salary_by_league_and_season
from scorebook.plans.exports import refresh_stale_reports, saved_reports_export
from scorebook.plans.single_models import dim_roster, fct_player_salaries
from scorebook.sinks.warehouse import Warehouse
from tests.support import (
    append_source_file,
    make_game_line,
    make_player,
    collect_sorted_rows,
    salary,
)


def test_only_reports_downstream_of_rebuilt_mart_are_refreshed(spark, sources, target):
    source_dir = sources(
        raw_game_stats=[make_game_line(home_runs=2)],
        raw_players=[make_player()],
        raw_salaries=[salary()],
    )
    saved_reports_export(spark, source_dir, target=target)

    def run_refresh() -> set[str]:
        summary = refresh_stale_reports(Warehouse(spark, target)).collect()
        assert {row.report_name for row in summary} == set(SAVED_REPORTS)
        return {row.report_name for row in summary if row.renewed}

    dim_roster(
        spark, sources(raw_players=[make_player(last_name="Renamed")]), target=target
    )
    assert run_refresh() == {"home_run_leaders_by_season", "pitcher_cost_efficiency"}
    assert collect_sorted_rows(
        spark.table("mart.home_run_leaders_by_season"), "full_name"
    ) == [("Test Renamed",)]

    append_source_file(source_dir, "raw_salaries", [salary(amount=2_000_000)])
    fct_player_salaries(spark, source_dir, target=target)
    # Corrupt the source files so that any attempt to read them fails.
    for file in Path(source_dir).glob("*/*.parquet"):
        file.write_bytes(b"not Parquet")
    assert run_refresh() == {
        name for name in SAVED_REPORTS if name.startswith("salary")
    } | {"pitcher_cost_efficiency"}
    assert collect_sorted_rows(
        spark.table("mart.salary_by_league_and_season"), "total_salary_millions"
    ) == [(3.0,)]

    files_before = sorted(Path(target).rglob("*"))
    assert main(["renew", "--target", target]) == 0
    assert sorted(Path(target).rglob("*")) == files_before


def test_report_refresh_fails_when_mart_is_not_published(
    spark, sources, target, capsys
):
    assert main(["renew", "--target", target]) == 2
    assert "mart.dim_roster" in capsys.readouterr().err

    salary_by_league_and_season(spark, sources(raw_salaries=[salary()]), target=target)
    with pytest.raises(
        FileNotFoundError, match=r": mart\.fct_player_salaries\. Run a build first"
    ):
        refresh_stale_reports(Warehouse(spark, target))
