"""End-to-end CLI tests covering arguments, printed output and exit codes."""

import re
from pathlib import Path

import pytest

from scorebook.cli import main
from scorebook.jobs import JOBS
from tests.support import (
    append_source_file,
    make_game_line,
    make_player,
    collect_sorted_rows,
    salary,
)


@pytest.fixture
def league(spark, sources):
    return sources(
        raw_game_stats=[make_game_line()],
        raw_players=[make_player("P1", "Pitcher"), make_player("P2")],
        raw_salaries=[salary("P1", 111), salary("P1", 444, 2023), salary("P2", 222)],
        raw_teams=[{"team_id": "TEAM1"}],
    )


def test_built_marts_can_be_queried_and_rebuilt(
    spark, league, target, tmp_path, capsys
):
    common_args = [
        "--target",
        target,
        "--environment",
        "dev",
        "--personal-schema",
        "dev_cli",
        "--run-date",
        "2024-10-01",
    ]
    assert main(["build", "--source", league, "--resume", *common_args]) == 0
    assert "time_spine_daily" in capsys.readouterr().out

    query = "total_salary --group-by metric_time --where player__is_pitcher = true --order-by total_salary:desc"
    assert (
        main(
            [
                "query",
                *query.split(),
                "--limit",
                "1",
                "--output",
                str(tmp_path / "answer"),
                *common_args,
            ]
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "answer")), "total_salary"
    ) == [(444,)]

    assert (
        main(
            [
                "build",
                "--source",
                league,
                "--changed",
                "fct_player_salaries",
                *common_args,
            ]
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert "pitcher_salary_analysis" in stdout and "dim_roster" not in stdout

    assert (
        main(
            [
                "test",
                "--source",
                league,
                "--select",
                "pitcher_salary_analysis",
                *common_args,
            ]
        )
        == 0
    )
    assert capsys.readouterr().out.count("pass") == 4

    assert main(["superseded", "--target", target]) == 0
    assert "fct_player_salaries/version=000001" in capsys.readouterr().out


def test_builds_single_model_in_new_target(league, target, capsys):
    assert (
        main(
            [
                "build",
                "--source",
                league,
                "--target",
                target,
                "--select",
                "fct_player_salaries",
            ]
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert "fct_player_salaries" in stdout and "stg_game_stats" not in stdout


def test_compare_reports_differences_between_dev_and_prod(
    spark, league, target, tmp_path
):
    refresh_args = [
        "refresh",
        "--source",
        league,
        "--target",
        target,
        "--run-date",
        "2024-10-01",
    ]
    assert main(refresh_args) == 0
    append_source_file(league, "raw_game_stats", [make_game_line(runs=2)])
    assert (
        main(
            [*refresh_args, "--environment", "dev", "--personal-schema", "dev_compared"]
        )
        == 0
    )
    output_path = str(tmp_path / "changes")
    assert (
        main(
            [
                "compare",
                "--target",
                target,
                "--personal-schema",
                "dev_compared",
                "--output",
                output_path,
            ]
        )
        == 0
    )
    changes = collect_sorted_rows(spark.read.parquet(output_path))
    assert changes == [
        ("player_performance_analysis", "P1", 2024, "changed", 1, 1, "total_runs")
    ]


def test_freshness_exits_nonzero_for_stale_source(league):
    freshness_args = ["freshness", "--source", league, "--check-time"]
    assert main([*freshness_args, "2024-05-03T12:00"]) == 0
    assert main([*freshness_args, "2024-05-05T12:00"]) == 1


def test_invalid_query_is_rejected_with_error_message(league, capsys):
    assert (
        main(
            [
                "query",
                "total_hits",
                "--group-by",
                "player_salary__league",
                "--source",
                league,
            ]
        )
        == 2
    )
    assert "cannot be reached" in capsys.readouterr().err


def test_csv_files_are_loaded(spark, tmp_path, target):
    (tmp_path / "raw_salaries.csv").write_text(
        "player_id,year,salary,team_id\nP1,2024,5,TEAM1 \n"
    )
    assert main(["load-csv", str(tmp_path), "--target", target, "--trim"]) == 0
    assert collect_sorted_rows(spark.table("landing.raw_salaries_loaded")) == [
        ("P1", 2024, 5, "TEAM1")
    ]


def test_loaded_csv_files_can_serve_as_sources(spark, tmp_path, target, capsys):
    (tmp_path / "raw_salaries.csv").write_text(
        "player_id,year,salary,team_id\nP1,2024,700,TEAM1\nP2,2024,77,TEAM1\n"
    )
    load_args = [
        "load-csv",
        str(tmp_path),
        "--target",
        target,
        "--as-source",
        str(tmp_path / "raw"),
    ]
    assert main(load_args) == 0
    assert (
        main(["query", "total_salary", "total_hits", "--source", str(tmp_path / "raw")])
        == 0
    )
    assert "777" in capsys.readouterr().out
    assert main(load_args) == 2


def test_where_any_and_career_filters(league, capsys):
    or_filters = (
        "--where-any player__position = Catcher --where-any metric_time < 2024-01-01"
    )
    assert main(["query", "total_salary", *or_filters.split(), "--source", league]) == 0
    assert "666" in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "total_salary",
                "--career",
                "contract_count",
                ">",
                "1",
                "--source",
                league,
            ]
        )
        == 0
    )
    assert "555" in capsys.readouterr().out


def test_failed_data_tests_exit_nonzero_only_in_strict_mode(spark, sources, target):
    args = [
        "test",
        "--source",
        sources(raw_players=[make_player(None)]),
        "--target",
        target,
        "--select",
        "stg_players",
    ]
    assert main(args) == 0
    assert main([*args, "--strict"]) == 1


def test_rule_option_runs_expression_test_on_model(spark, league, target):
    args = [
        "test",
        "--source",
        league,
        "--target",
        target,
        "--select",
        "pitcher_salary_analysis",
        "--strict",
    ]
    assert (
        main([*args, "--rule", "pitcher_salary_analysis", "modest", "salary < 1000"])
        == 0
    )
    assert (
        main([*args, "--rule", "pitcher_salary_analysis", "modest", "salary < 200"])
        == 1
    )
    assert collect_sorted_rows(
        spark.table("audit.expression_pitcher_salary_analysis_modest"), "salary"
    ) == [(444,)]


def test_jobs_run_by_name(league, capsys):
    assert (
        main(
            [
                "run",
                "roster_current_team",
                "--source",
                league,
                "--run-date",
                "2023-12-31",
            ]
        )
        == 0
    )
    assert "444" in capsys.readouterr().out


@pytest.mark.parametrize("kind", ["jobs", "models", "metrics", "dimensions", "reports"])
def test_list_command_prints_entries(kind, capsys):
    assert main(["list", kind]) == 0
    assert len(capsys.readouterr().out.splitlines()) >= 7


def test_documented_jobs_match_registry():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert set(re.findall(r"^\| `(\w+)`", jobs_doc, re.MULTILINE)) == set(JOBS)
