"""Tests for incremental merge jobs: deduplication, idempotency, failure recovery and late-arriving data."""

from datetime import date, datetime
from pathlib import Path

import pytest

from scorebook.incremental.contracts import salaries_upsert
from scorebook.incremental.latest_delivery import (
    game_stats_latest_delivery,
    publish_latest_lines,
)
from scorebook.incremental.loads import SourceChangedError
from scorebook.incremental.player_seasons import (
    open_totals_table,
    player_seasons_incremental_merge,
)
from scorebook.sinks.warehouse import Warehouse
from tests.support import (
    DEFAULT_LOADED_AT,
    assert_matches_sql,
    append_source_file,
    run_duckdb_query,
    make_game_line,
    collect_sorted_rows,
    salary,
    make_salary_change,
    stopped_at,
    write_sources,
    write_table,
)

LATER_TIMESTAMP = datetime(2025, 1, 1)


def test_deduplication_audits_dropped_rows_and_is_idempotent(spark, sources, target):
    original = make_game_line(hits=1)
    corrected = make_game_line(
        game_date=date(2023, 5, 1), hits=2, loaded_at=LATER_TIMESTAMP
    )
    null_key_rows = [
        make_game_line(None, hits=3),
        make_game_line(None, None, hits=4, loaded_at=LATER_TIMESTAMP),
    ]
    source_dir = sources(
        raw_game_stats=[original, original, *[corrected] * 3, *null_key_rows]
    )
    latest_df = game_stats_latest_delivery(spark, source_dir, target=target)
    assert collect_sorted_rows(
        spark.table("mart.game_stats_latest"), "hits", "year"
    ) == [(2, 2023), (3, 2024), (4, None)]
    assert all(
        "year=2023" in row[0]
        for row in latest_df.where("year = 2023")
        .selectExpr("input_file_name()")
        .collect()
    )
    dropped_rows = collect_sorted_rows(
        spark.table("audit.game_stats_dropped"), "hits", "reason", "dropped_copies"
    )
    assert dropped_rows == [(1, "superseded", 2), (2, "repeated", 2)]

    assert collect_sorted_rows(
        publish_latest_lines(Warehouse(spark, target), latest_df.drop("year"))
    ) == collect_sorted_rows(latest_df)
    assert spark.table("audit.game_stats_dropped").isEmpty()


def test_latest_game_stats_overwrites_only_selected_season(spark, sources, target):
    source_dir = sources(
        raw_game_stats=[make_game_line("P1", date(2023, 5, 1)), make_game_line("P2")]
    )
    previous_df = game_stats_latest_delivery(spark, source_dir, target=target)
    append_source_file(
        source_dir,
        "raw_game_stats",
        [
            make_game_line("P3", date(2023, 5, 1)),
            make_game_line("P2", hits=4, loaded_at=LATER_TIMESTAMP),
        ],
    )
    game_stats_latest_delivery(spark, source_dir, target=target, seasons=[2024])
    assert collect_sorted_rows(
        spark.table("mart.game_stats_latest"), "player_id", "hits"
    ) == [("P1", 0), ("P2", 4)]
    assert collect_sorted_rows(
        spark.table("audit.game_stats_dropped"), "player_id", "hits"
    ) == [("P2", 0)]
    assert collect_sorted_rows(previous_df, "player_id", "hits") == [
        ("P1", 0),
        ("P2", 0),
    ]


def test_season_totals_merge_resumes_after_failure(spark, messy_league, target):
    with stopped_at("player_season_totals", 2):
        player_seasons_incremental_merge(spark, messy_league, target=target)
    assert list(open_totals_table(Warehouse(spark, target)).applied) == [1]
    totals_df = player_seasons_incremental_merge(spark, messy_league, target=target)
    assert_matches_sql(totals_df, messy_league, "player_seasons_incremental_merge")


def test_late_files_are_merged_exactly_once_regardless_of_load_time(
    spark, tmp_path, target
):
    last_year = datetime(2023, 6, 1)
    source_dir = write_sources(
        tmp_path / "the scorers' 100%",
        raw_game_stats=[make_game_line(hits=1, loaded_at=last_year)],
    )
    player_seasons_incremental_merge(spark, source_dir, target=target)
    append_source_file(
        source_dir,
        "raw_game_stats",
        [make_game_line(hits=10, loaded_at=last_year), make_game_line("P2", hits=2)],
    )
    append_source_file(
        source_dir,
        "raw_game_stats",
        [
            make_game_line("P3", hits=3, loaded_at=datetime(2020, 1, 1)),
            make_game_line("P4", loaded_at=LATER_TIMESTAMP),
        ],
    )
    player_seasons_incremental_merge(spark, source_dir, target=target)

    files_before_rerun = sorted(Path(target).rglob("*"))
    totals_df = player_seasons_incremental_merge(spark, source_dir, target=target)
    assert sorted(Path(target).rglob("*")) == files_before_rerun
    assert collect_sorted_rows(totals_df, "total_hits", "last_load") == [
        (0, 3),
        (2, 2),
        (3, 1),
        (11, 1),
    ]
    assert_matches_sql(totals_df, source_dir, "player_seasons_incremental_merge")


def test_interrupted_merge_resumes_with_original_files_and_cutoffs(
    spark, sources, target
):
    lines = [
        make_game_line(hits=1, loaded_at=datetime(2023, 6, 1)),
        make_game_line(hits=10),
        make_game_line(hits=100, loaded_at=LATER_TIMESTAMP),
    ]
    source_dir = sources(raw_game_stats=lines)
    with stopped_at("player_season_totals", 2):
        player_seasons_incremental_merge(spark, source_dir, target=target)
    append_source_file(source_dir, "raw_game_stats", lines)
    totals_df = player_seasons_incremental_merge(
        spark, source_dir, cutoffs=[LATER_TIMESTAMP], target=target
    )
    assert collect_sorted_rows(totals_df, "total_hits") == [(222,)]


def test_merge_fails_if_processed_file_is_rewritten(spark, sources, target):
    source_dir = sources(raw_game_stats=[make_game_line(hits=1)])
    player_seasons_incremental_merge(spark, source_dir, cutoffs=[], target=target)
    write_table(
        Path(source_dir, "raw_game_stats.parquet", "part-0.parquet"),
        "raw_game_stats",
        [make_game_line(hits=2)],
    )
    with pytest.raises(SourceChangedError, match="part-0.parquet was rewritten"):
        player_seasons_incremental_merge(spark, source_dir, target=target)


def test_upsert_merges_late_files_from_both_sources_and_quarantines_null_keys(
    spark, sources, target
):
    changes = [
        make_salary_change(1, DEFAULT_LOADED_AT, amount=5),
        make_salary_change(2, DEFAULT_LOADED_AT, player_id=None),
    ]
    source_dir = sources(
        raw_salaries=[salary(), salary("P2", 1)], salary_changes=changes
    )
    salaries_upsert(spark, source_dir, loads=1, target=target)
    backdated = {"loaded_at": datetime(2020, 1, 1)}
    append_source_file(
        source_dir,
        "salary_changes",
        [
            make_salary_change(3, DEFAULT_LOADED_AT, is_deleted=True),
            changes[1] | backdated,
        ],
    )
    append_source_file(
        source_dir,
        "raw_salaries",
        [salary("P2", 9, **backdated), salary("P3", 3, **backdated), salary(None)],
    )
    for _ in range(2):
        contracts_df = salaries_upsert(spark, source_dir, loads=1, target=target)
    assert collect_sorted_rows(contracts_df, "player_id", "salary") == [
        ("P2", 1),
        ("P3", 3),
    ]
    assert [
        spark.table(f"audit.keyless_{name}").count()
        for name in ("salaries", "salary_changes")
    ] == [1, 2]


@pytest.mark.parametrize(
    ("table", "number"), [("contract_state", 2), ("keyless_salary_changes", 0)]
)
def test_contract_upsert_resumes_after_failure(
    spark, messy_league, target, table, number
):
    with stopped_at(table, number):
        salaries_upsert(spark, messy_league, target=target)
    for _ in range(2):
        salaries_upsert(spark, messy_league, loads=2, target=target)
    assert_matches_sql(
        spark.table("mart.current_contracts"), messy_league, "salaries_upsert"
    )
    for source_table, quarantine_table in [
        ("raw_salaries", "keyless_salaries"),
        ("salary_changes", "keyless_salary_changes"),
    ]:
        null_key_rows = run_duckdb_query(
            messy_league, f"FROM {source_table} WHERE player_id IS NULL OR year IS NULL"
        )
        assert (
            spark.table(f"audit.{quarantine_table}").count()
            == len(null_key_rows.fetchall())
            > 0
        )


def test_out_of_order_change_does_not_restore_deleted_contract(spark, sources, target):
    source_dir = sources(
        raw_salaries=[salary()],
        salary_changes=[make_salary_change(2, DEFAULT_LOADED_AT, is_deleted=True)],
    )
    assert salaries_upsert(spark, source_dir, target=target).isEmpty()
    append_source_file(
        source_dir,
        "salary_changes",
        [make_salary_change(1, DEFAULT_LOADED_AT, amount=5, loaded_at=LATER_TIMESTAMP)],
    )
    assert salaries_upsert(spark, source_dir, loads=1, target=target).isEmpty()
    append_source_file(
        source_dir,
        "salary_changes",
        [
            make_salary_change(
                3, DEFAULT_LOADED_AT, amount=6, loaded_at=datetime(2025, 2, 1)
            )
        ],
    )
    assert collect_sorted_rows(
        salaries_upsert(spark, source_dir, loads=1, target=target),
        "salary",
        "change_id",
    ) == [(6, 3)]
