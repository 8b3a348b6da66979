"""Scan counts on game stats for multi-step jobs when data that scales with game stats is too large to broadcast."""

from datetime import date, datetime
from itertools import takewhile

import pytest

from scorebook.jobs import JOBS
from scorebook.session import configured
from tests.support import (
    NO_BROADCAST,
    assert_matches_sql,
    assert_table_matches_sql,
    append_source_file,
    make_game_line,
    make_player,
    collect_sorted_rows,
    salary,
    write_sources,
)

LINE_COUNT = 12_000
LAST_YEAR_TIMESTAMP = datetime(2023, 6, 1)


@pytest.fixture(autouse=True)
def as_on_large_tables(spark):
    with configured(spark, NO_BROADCAST):
        yield


@pytest.fixture(scope="module")
def league(tmp_path_factory):
    """Write synthetic sources with few players and many game lines, including duplicates, null keys and orphans."""
    lines = [
        make_game_line(f"P{i % 20}", game_id=f"G{i // 20}", innings_pitched=1)
        for i in range(LINE_COUNT)
    ]
    edge_cases = [
        make_game_line(None),
        make_game_line("P99"),
        make_game_line(game_id=None),
        make_game_line(game_date=None, innings_pitched=2),
        make_game_line(hits=None),
        {},
    ]
    prior_year_line = make_game_line(
        game_date=date(2023, 5, 1), hits=3, loaded_at=LAST_YEAR_TIMESTAMP
    )
    players = [make_player(f"P{i}", "Pitcher") for i in (*range(20), 1)]
    return write_sources(
        tmp_path_factory.mktemp("league"),
        raw_game_stats=[*lines, *edge_cases, *edge_cases, prior_year_line],
        raw_players=[*players, make_player(None)],
        raw_salaries=[
            salary(loaded_at=LAST_YEAR_TIMESTAMP),
            salary(),
            salary("P2"),
            salary("P98"),
            salary(None),
        ],
    )


def measure_rows_read(spark, job):
    """Run a job and return the number of rows read from storage along with its result."""
    spark_context = spark.sparkContext._jsc.sc()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)

    def iter_stages_newest_first():
        spark_context.listenerBus().waitUntilEmpty()
        stages = spark_context.statusStore().stageList(
            None, False, False, no_quantiles, None
        )
        return (stages.apply(index) for index in range(stages.size()))

    last_stage_id = next((stage.stageId() for stage in iter_stages_newest_first()), -1)
    result = job()
    result.write.format("noop").mode("overwrite").save()
    job_stages = takewhile(
        lambda stage: stage.stageId() > last_stage_id, iter_stages_newest_first()
    )
    return sum(stage.inputRecords() for stage in job_stages), result


def test_rebuild_for_new_salaries_does_not_rescan_game_stats(spark, league):
    rows_read, result = measure_rows_read(
        spark, lambda: JOBS["salary_models_rebuild_dev"](spark, league)
    )
    # One scan for the totals and four to count the views. All other tables add up to less than one more scan.
    assert LINE_COUNT < rows_read < 6 * LINE_COUNT
    assert_matches_sql(result, league, "salary_models_rebuild_dev")
    for model_name in (
        "fct_player_salaries",
        "player_performance_analysis",
        "pitcher_salary_analysis",
    ):
        assert_table_matches_sql(
            spark.table(f"dev_analyst.{model_name}"), league, model_name
        )


def test_rebuild_for_new_game_stats_recomputes_aggregates(spark, league):
    model_name = "player_performance_analysis"
    result = JOBS["salary_models_rebuild_dev"](
        spark, league, changed_source="raw_game_stats"
    )
    assert collect_sorted_rows(
        result.where(result.model_name == model_name),
        "rebuilt",
        "rows_before",
        "rows_after",
    ) == [(True, 2, 30)]
    assert_table_matches_sql(
        spark.table(f"dev_analyst.{model_name}"), league, model_name
    )


def test_build_scans_player_ids_once_for_row_counts_and_data_tests(
    spark, league, target
):
    rows_read, result = measure_rows_read(
        spark, lambda: JOBS["warehouse_build"](spark, league, target=target)
    )
    # Four scans for the models, and one each for the player IDs, a sample of hot keys and the failing rows.
    assert LINE_COUNT < rows_read < 8 * LINE_COUNT
    assert_matches_sql(result, league, "warehouse_build")
    assert (
        collect_sorted_rows(
            spark.table("audit.relationships_stg_game_stats_player_id"), "player_id"
        )
        == [("P99",)] * 2
    )
    assert collect_sorted_rows(
        spark.table("audit.relationships_fct_player_salaries_player_id"), "player_id"
    ) == [("P98",)]
    assert spark.table("audit.not_null_stg_game_stats_player_id").count() == 4
    assert (
        spark.table("audit.not_null_int_pitcher_performance_trends_game_date").count()
        == 4
    )


def test_streaming_totals_scan_batch_once_to_list_games(spark, sources, target):
    job_name = "stream_player_season_totals"
    initial_lines = [
        make_game_line(
            player_id, game_id=game_id, hits=1, loaded_at=LAST_YEAR_TIMESTAMP
        )
        for player_id in ("P1", "P2")
        for game_id in "AB"
    ]
    source_dir = sources(raw_game_stats=initial_lines)
    JOBS[job_name](spark, source_dir, target=target)
    null_key_lines = [
        make_game_line(None),
        make_game_line(game_id=None),
        make_game_line(game_date=None),
        {},
    ]
    # The first of these batches compacts an earlier index run; the second does not.
    for game_id in "AB":
        lines = [
            make_game_line(f"P{i % 40}", game_id=f"{game_id}{i // 40}")
            for i in range(LINE_COUNT)
        ]
        redelivered_line = make_game_line(
            game_id=game_id, hits=1, loaded_at=LAST_YEAR_TIMESTAMP
        )
        season_correction = make_game_line(
            "P2", date(2023, 5, 1), game_id=game_id, hits=None
        )
        append_source_file(
            source_dir,
            "raw_game_stats",
            [
                *lines,
                redelivered_line,
                season_correction,
                season_correction,
                *null_key_lines,
            ],
        )
        rows_read, result = measure_rows_read(
            spark, lambda: JOBS[job_name](spark, source_dir, target=target)
        )
        # One scan each to store the lines, list their games, count their keys, compare duplicates and aggregate the rest.
        assert LINE_COUNT < rows_read < 6 * LINE_COUNT
        assert_matches_sql(result, source_dir, job_name)

    append_source_file(source_dir, "raw_game_stats", null_key_lines)
    assert_matches_sql(
        JOBS[job_name](spark, source_dir, target=target), source_dir, job_name
    )
