"""Streaming jobs: restart recovery and late-arriving files."""

import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from math import ceil
from pathlib import Path
from time import monotonic, sleep
from unittest.mock import patch

import pytest

from scorebook.incremental.loads import SourceChangedError
from scorebook.jobs import JOBS
from scorebook.operators.frames import materialize
from scorebook.session import configured, create_local_df
from scorebook.sinks.folders import TableFolder
from scorebook.sinks.warehouse import Warehouse
from scorebook.sources.tables import read_source
from scorebook.streaming.feed import TriggerConfig
from scorebook.streaming.line_history import LineHistory, index_runs
from tests.support import (
    DEFAULT_LOADED_AT,
    assert_matches_sql,
    append_source_file,
    make_game_line,
    get_physical_plan,
    make_player,
    collect_sorted_rows,
    salary,
    make_salary_change,
    stopped_at,
    write_table,
)

NEXT_YEAR_TIMESTAMP = datetime(2025, 5, 2)


@pytest.mark.parametrize(
    ("name", "table", "number"),
    [
        ("stream_game_stats_ingest", "game_stats_accepted", 1),
        ("stream_player_season_totals", "live_season_totals", 1),
        ("stream_quality_starts", "quality_starts", 1),
        ("stream_load_monitor", "daily_loads", 1),
        ("stream_team_payroll", "team_payroll", 2),
    ],
)
def test_output_is_exactly_once_with_failures_before_and_after_write(
    spark, messy_league, target, name, table, number
):
    for after_writing in (False, True):
        with stopped_at(table, number, after_writing=after_writing):
            JOBS[name](spark, messy_league, target=target)
    assert_matches_sql(
        JOBS[name](spark, messy_league, target=target), messy_league, name
    )


def test_single_file_is_split_into_batches_and_processed_once(
    spark, small_league, target
):
    for _ in range(2):
        result = JOBS["stream_load_monitor"](spark, small_league, target=target)
    assert len(list(Path(target).glob("*/*/checkpoint/commits/[0-9]*"))) == 3
    assert_matches_sql(result, small_league, "stream_load_monitor")


@pytest.mark.parametrize("waiting", range(1, 12))
def test_files_per_batch_yields_at_least_requested_batch_count(waiting):
    assert (
        min(waiting, 3)
        <= ceil(waiting / TriggerConfig(batches=3).files_per_batch(waiting))
        <= 4
    )


def test_polling_stream_ingests_new_files_until_stopped(spark, sources, target):
    def wait_for_batch(batch_id):
        deadline = monotonic() + 120
        while not list(Path(target).glob(f"*/*/checkpoint/commits/{batch_id}")):
            assert monotonic() < deadline and not job_future.done()
            sleep(0.1)

    source_dir = sources(raw_game_stats=[make_game_line()])
    late_file = (
        Path(sources(raw_game_stats=[make_game_line(None)]))
        / "raw_game_stats.parquet"
        / "part-0.parquet"
    )
    with ThreadPoolExecutor() as pool:
        job_future = pool.submit(
            JOBS["stream_load_monitor"],
            spark,
            source_dir,
            target=target,
            pace=TriggerConfig(poll_seconds=1),
        )
        try:
            wait_for_batch(0)
            # A hard link makes the file appear atomically, as it would from a real loader.
            (Path(source_dir) / "raw_game_stats.parquet" / "late.parquet").hardlink_to(
                late_file
            )
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_rows(
        job_future.result(), "game_lines", "missing_key_lines"
    ) == [(2, 1)]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_late_correction_can_move_line_to_another_season(spark, sources, target):
    source_dir = sources(raw_game_stats=[make_game_line(hits=1)])

    def run_and_collect_totals():
        return collect_sorted_rows(
            JOBS["stream_player_season_totals"](spark, source_dir, target=target),
            "year",
            "game_lines",
            "hits",
        )

    assert run_and_collect_totals() == [(2024, 1, 1)]
    correction = make_game_line(
        game_date=date(2023, 5, 1), hits=2, loaded_at=NEXT_YEAR_TIMESTAMP
    )
    append_source_file(source_dir, "raw_game_stats", [correction])
    assert run_and_collect_totals() == [(2023, 1, 2)]
    append_source_file(
        source_dir,
        "raw_game_stats",
        [correction, correction | {"hits": 10}, make_game_line(hits=100)],
    )
    assert run_and_collect_totals() == [(2023, 2, 12)]


def test_batch_reads_line_history_only_for_its_own_games(spark, sources, target):
    history = LineHistory(Warehouse(spark, target))
    batches = [
        [
            make_game_line(game_id="G1", game_date=date(2023, 5, 1)),
            make_game_line(game_id="G2", game_date=date(2023, 5, 1)),
        ],
        [make_game_line(game_id="G3", game_date=date(2022, 5, 1))],
        [make_game_line(game_id="G1"), make_game_line(game_id="G4")],
    ]
    for batch_id, lines in enumerate(batches):
        history.record(
            batch_id,
            read_source(spark, sources(raw_game_stats=lines), "raw_game_stats"),
        )
    # Corrupt the unrelated batch so that any attempt to read it fails.
    (unrelated_file,) = Path(target).glob("*/lines_seen/batch=000001-*/*/*.parquet")
    unrelated_file.write_bytes(b"not a Parquet file")

    assert collect_sorted_rows(history.games_of(2), "game_id", "was_known") == [
        ("G1", False),
        ("G1", True),
        ("G4", False),
    ]


@pytest.mark.parametrize(
    ("threshold", "join"), [("100", "SortMergeJoin"), ("1m", "BroadcastHashJoin")]
)
def test_game_ids_are_broadcast_only_for_small_batches(
    spark, sources, target, threshold, join
):
    history = LineHistory(Warehouse(spark, target))
    for batch_id in range(2):
        history.record(
            batch_id,
            read_source(
                spark, sources(raw_game_stats=[make_game_line()]), "raw_game_stats"
            ),
        )
    with (
        configured(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}),
        patch(
            "scorebook.streaming.line_history.materialize", wraps=materialize
        ) as materialize_spy,
    ):
        history.games_of(1, create_local_df(spark, [("G1",)], "game_id string"))
        assert join in get_physical_plan(materialize_spy.call_args_list[0].args[0])


def test_small_batch_after_twenty_batches_reads_few_folders_and_rewrites_one_bucket(
    spark, sources, target
):
    source_dir = sources()
    for i in range(20):
        append_source_file(
            source_dir,
            "raw_game_stats",
            [make_game_line(f"P{i}", game_id=f"G{i}", hits=1)],
        )
    JOBS["stream_player_season_totals"](
        spark, source_dir, target=target, pace=TriggerConfig(batches=21)
    )
    append_source_file(
        source_dir,
        "raw_game_stats",
        [make_game_line("P3", game_id="G3", hits=5, loaded_at=NEXT_YEAR_TIMESTAMP)],
    )
    with patch.object(
        TableFolder, "read", autospec=True, side_effect=TableFolder.read
    ) as read_spy:
        totals_df = JOBS["stream_player_season_totals"](
            spark, source_dir, target=target
        )

    folders_read = {
        folder for call in read_spy.call_args_list[:-1] for folder in call.args[2]
    }
    folders_per_table = Counter(
        re.search(r"/(\w+)/(batch|revision)=", folder)[1] for folder in folders_read
    )
    assert folders_per_table == {
        "game_index": 3,
        "lines_seen": 2,
        "live_season_totals": 1,
    }
    assert (
        len(
            list(
                Path(target).glob("mart/live_season_totals/revision=000021-*/bucket=*")
            )
        )
        == 1
    )
    assert_matches_sql(totals_df, source_dir, "stream_player_season_totals")


def test_index_run_count_grows_logarithmically():
    assert [index_runs(batch_count) for batch_count in (0, 1, 6, 8)] == [
        [],
        [0],
        [5, 3],
        [7],
    ]
    assert max(len(index_runs(batch_count)) for batch_count in range(100_000)) == 16


def test_contract_change_reads_only_affected_player_and_team_buckets(
    spark, sources, target
):
    source_dir = sources(
        raw_salaries=[salary(f"P{i}", i, team_id=f"TEAM{i % 20}") for i in range(200)]
    )
    JOBS["stream_team_payroll"](spark, source_dir, target=target, buckets=16)
    append_source_file(
        source_dir,
        "salary_changes",
        [
            make_salary_change(
                1, DEFAULT_LOADED_AT, player_id="P199", amount=7, team_id="TEAM0"
            )
        ],
    )
    with patch.object(
        TableFolder, "read", autospec=True, side_effect=TableFolder.read
    ) as read_spy:
        payroll_df = JOBS["stream_team_payroll"](spark, source_dir, target=target)
    folders_read = {
        folder
        for call in read_spy.call_args_list
        for folder in call.args[2]
        if "/revision=000000-" in folder
    }
    assert len([folder for folder in folders_read if "/bucket=" in folder]) <= 3
    assert_matches_sql(payroll_df, source_dir, "stream_team_payroll")

    append_source_file(source_dir, "raw_salaries", [salary()])
    with pytest.raises(SourceChangedError, match="raw_salaries has grown"):
        JOBS["stream_team_payroll"](spark, source_dir, target=target)


def test_rejects_overwritten_single_file_source(spark, tmp_path, target):
    write_table(
        tmp_path / "raw_game_stats.parquet", "raw_game_stats", [make_game_line()]
    )
    JOBS["stream_load_monitor"](spark, str(tmp_path), target=target)
    write_table(
        tmp_path / "raw_game_stats.parquet", "raw_game_stats", [make_game_line()] * 5
    )
    with pytest.raises(SourceChangedError, match="was rewritten"):
        JOBS["stream_load_monitor"](spark, str(tmp_path), target=target)


def test_quality_start_is_emitted_once_and_never_retracted(spark, sources, target):
    quality_start = make_game_line(innings_pitched=6, earned_runs=3)
    source_dir = sources(
        raw_game_stats=[quality_start], raw_players=[make_player("P1", "Pitcher")] * 2
    )
    JOBS["stream_quality_starts"](spark, source_dir, target=target)
    append_source_file(
        source_dir,
        "raw_game_stats",
        [
            quality_start | {"earned_runs": runs, "loaded_at": NEXT_YEAR_TIMESTAMP}
            for runs in (2, 9)
        ],
    )
    JOBS["stream_quality_starts"](spark, source_dir, target=target)
    assert collect_sorted_rows(
        spark.table("mart.quality_starts"), "game_id", "full_name"
    ) == [("G1", "Test P1")]


def test_line_is_ingested_once_when_players_change_before_restart(
    spark, sources, target
):
    source_dir = sources(
        raw_game_stats=[make_game_line("P1"), make_game_line("P2")],
        raw_players=[make_player("P1")],
    )
    with stopped_at("game_stats_accepted", 0):
        JOBS["stream_game_stats_ingest"](spark, source_dir, target=target)
    append_source_file(source_dir, "raw_players", [make_player("P2")])
    ingest_summary_df = JOBS["stream_game_stats_ingest"](
        spark, source_dir, target=target
    )
    assert sum(row.game_lines for row in ingest_summary_df.collect()) == 2


def test_payroll_moves_transferred_contract_and_drops_empty_season(
    spark, sources, target
):
    team_change = make_salary_change(1, DEFAULT_LOADED_AT, amount=9, team_id="TEAM2")
    changes = [
        team_change,
        make_salary_change(2, DEFAULT_LOADED_AT, year=2023, is_deleted=True),
    ]
    source_dir = sources(
        raw_salaries=[salary("P1", 8), salary("P2", 3), salary(year=2023)],
        salary_changes=changes,
    )
    JOBS["stream_team_payroll"](spark, source_dir, target=target)
    payroll_rows = collect_sorted_rows(
        spark.table("mart.team_payroll"), "team_id", "year", "contracts", "max_salary"
    )
    assert payroll_rows == [("TEAM1", 2024, 1, 3), ("TEAM2", 2024, 1, 9)]
