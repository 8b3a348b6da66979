"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from scorebook.jobs import JOBS
from scorebook.models.registry import MODELS, ModelFrames, sort_for_display
from scorebook.operators.frames import materialize
from scorebook.session import configured
from tests.support import (
    NO_BROADCAST,
    SPLIT_SKEW,
    make_game_line,
    get_physical_plan,
    make_player,
    salary,
)


@pytest.fixture(autouse=True)
def as_on_large_tables(spark):
    with configured(
        spark, NO_BROADCAST | {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        yield


def find_box_score_scans(plan):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "raw_game_stats" in line
    ]


@pytest.mark.parametrize("name", MODELS)
def test_model_plans_avoid_nested_loops_windows_and_single_partitions(
    spark, small_league, name
):
    plan = get_physical_plan(ModelFrames(spark, small_league)[name])
    assert not re.search("NestedLoop|CartesianProduct|Window|SinglePartition", plan)


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("player_performance_analysis", 1),
        ("int_player_value_analysis", 1),
        ("int_pitcher_performance_trends", 2),
    ],
)
def test_models_reuse_season_aggregates(spark, messy_league, name, scans):
    assert (
        len(
            find_box_score_scans(
                get_physical_plan(ModelFrames(spark, messy_league)[name])
            )
        )
        == scans
    )


@pytest.mark.parametrize(
    "name",
    [
        "season_leaderboards",
        "contract_coverage_gaps",
        "dq_source_profile",
        "team_standings",
    ],
)
def test_analyses_scan_box_scores_once(spark, small_league, name):
    assert (
        len(find_box_score_scans(get_physical_plan(JOBS[name](spark, small_league))))
        == 1
    )


def test_metric_query_prunes_unused_columns(spark, small_league):
    (scan,) = find_box_score_scans(
        get_physical_plan(JOBS["cumulative_home_runs_by_season"](spark, small_league))
    )
    assert (
        "ReadSchema: struct<player_id:string,game_date:date,home_runs:bigint>" in scan
    )


def test_innings_filter_is_pushed_down_to_file_scans(spark, small_league):
    scans = find_box_score_scans(
        get_physical_plan(
            ModelFrames(spark, small_league)["int_pitcher_performance_trends"]
        )
    )
    assert scans and all("GreaterThan(innings_pitched,0.0)" in scan for scan in scans)


@pytest.mark.parametrize(
    ("name", "condition", "pushed", "tables"),
    [
        (
            "int_pitcher_performance_trends",
            "player_id = 'P7'",
            "EqualTo(player_id,P7)",
            ["game_stats", "players"],
        ),
        (
            "int_player_value_analysis",
            "year = 2024",
            "2024",
            ["game_stats", "salaries"],
        ),
    ],
)
def test_filter_on_view_is_pushed_down_to_file_scans(
    spark, small_league, name, condition, pushed, tables
):
    JOBS[name](spark, small_league)
    plan = get_physical_plan(spark.table(f"intermediate.{name}").where(condition))
    for table in tables:
        scans = [
            line
            for line in plan.splitlines()
            if "FileScan" in line and f"raw_{table}" in line
        ]
        assert scans and all(pushed in re.sub(r"#\d+", "", scan) for scan in scans)


def test_display_sort_spreads_tied_rows_across_partitions(spark):
    tied_df = spark.range(4000, numPartitions=8).selectExpr(
        "2024 AS year", "if(id = 1, NULL, 90000) AS salary"
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        sorted_rows = (
            sort_for_display(MODELS["pitcher_salary_analysis"], tied_df)
            .selectExpr("salary", "spark_partition_id()")
            .collect()
        )
    assert sorted_rows[0].salary is None
    assert len({partition_id for _, partition_id in sorted_rows}) >= 4


@pytest.mark.parametrize(
    ("name", "repeated", "adaptive"),
    [
        ("int_pitcher_performance_trends", "raw_game_stats", "true"),
        ("int_pitcher_performance_trends", "raw_players", "true"),
        ("int_player_value_analysis", "raw_salaries", "true"),
        ("dim_roster", "raw_players", "false"),
        ("fct_player_salaries", "raw_salaries", "false"),
    ],
)
def test_duplicate_source_rows_are_spread_across_partitions(
    spark, sources, name, repeated, adaptive
):
    source_dir = sources(
        raw_game_stats=[make_game_line(innings_pitched=7)],
        raw_players=[make_player("P1", "Pitcher")],
        raw_salaries=[salary()],
    )
    frames = ModelFrames(spark, source_dir)
    row = frames[repeated].first()
    literals = (
        F.lit(row[column]).cast(dtype).alias(column)
        for column, dtype in frames[repeated].dtypes
    )
    frames[repeated] = materialize(
        spark.range(160_000, numPartitions=16).select(*literals)
    )
    with configured(spark, SPLIT_SKEW | {"spark.sql.adaptive.enabled": adaptive}):
        partition_counts = (
            frames[name]
            .withColumn("task", F.spark_partition_id())
            .groupBy("task")
            .count()
            .collect()
        )
    assert sum(partition["count"] for partition in partition_counts) == 160_000
    assert len(partition_counts) >= 4
