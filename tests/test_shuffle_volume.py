"""Shuffle volume of jobs over all game stats when data that scales with game stats is too large to broadcast."""

from datetime import datetime
from random import Random

import pytest

from scorebook.jobs import JOBS
from scorebook.session import configured
from scorebook.sources.schemas import BATTING_STATS, PITCHING_COUNTS
from scorebook.sources.tables import read_source
from tests.support import (
    NO_BROADCAST,
    assert_matches_sql,
    append_source_file,
    make_game_line,
    write_sources,
)


@pytest.fixture(autouse=True)
def as_on_large_tables(spark):
    with configured(spark, NO_BROADCAST):
        yield


@pytest.fixture(scope="module")
def feed(tmp_path_factory):
    """Write synthetic game lines, plus a second file with a few duplicates and corrections."""
    rng = Random(0)
    lines = [
        make_game_line(
            f"P{i % 400}", game_id=f"G{i // 20}", opponent_team_id=f"TEAM{i // 400}"
        )
        | {stat: rng.randrange(9) for stat in (*BATTING_STATS, *PITCHING_COUNTS)}
        for i in range(20_000)
    ]
    source_dir = write_sources(tmp_path_factory.mktemp("feed"), raw_game_stats=lines)
    corrections = [
        row | {"hits": 0, "loaded_at": datetime(2025, 1, 1)} for row in lines[::500]
    ]
    append_source_file(source_dir, "raw_game_stats", [*lines[::700], *corrections])
    return source_dir


def measure_shuffle_bytes(spark, job):
    """Run a job and return the number of shuffle bytes written along with its result."""
    spark_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes():
        spark_context.listenerBus().waitUntilEmpty()
        return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    result = job()
    result.write.format("noop").mode("overwrite").save()
    return get_total_shuffle_bytes() - bytes_before, result


def assert_shuffles_less_than_raw_lines(spark, source_dir, job_name):
    full_shuffle_bytes, _ = measure_shuffle_bytes(
        spark,
        lambda: read_source(spark, source_dir, "raw_game_stats").repartition(
            "player_id"
        ),
    )
    job_shuffle_bytes, result = measure_shuffle_bytes(
        spark, lambda: JOBS[job_name](spark, source_dir)
    )
    assert 0 < job_shuffle_bytes < full_shuffle_bytes / 2
    assert_matches_sql(result, source_dir, job_name)


def test_latest_delivery_does_not_shuffle_lines_with_unique_keys(spark, feed):
    assert_shuffles_less_than_raw_lines(spark, feed, "game_stats_latest_delivery")


def test_streaming_totals_do_not_shuffle_full_batch_or_line_history(spark, feed):
    assert_shuffles_less_than_raw_lines(spark, feed, "stream_player_season_totals")


def test_additional_iterations_do_not_reshuffle_matchups(spark, feed):
    one_iteration_bytes, _ = measure_shuffle_bytes(
        spark, lambda: JOBS["opponent_adjusted_batting"](spark, feed, sweeps=1)
    )
    ten_iteration_bytes, _ = measure_shuffle_bytes(
        spark, lambda: JOBS["opponent_adjusted_batting"](spark, feed)
    )
    assert one_iteration_bytes < ten_iteration_bytes < 1.5 * one_iteration_bytes


def test_redelivery_impact_does_not_shuffle_lines_with_unique_keys(spark, feed):
    assert_shuffles_less_than_raw_lines(spark, feed, "dq_redelivery_impact")
