"""Tests for warehouse builds: published outputs, source validation and failure handling."""

import re
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from scorebook.metrics.reports import salary_by_league_and_season
from scorebook.metrics.request import InvalidRequest
from scorebook.models.registry import MART_TABLES, MODELS
from scorebook.plans import single_models
from scorebook.plans.exports import saved_reports_export
from scorebook.plans.full_build import warehouse_build
from scorebook.quality.suites import DATA_TESTS
from scorebook.sinks.warehouse import MART, Warehouse
from scorebook.sources.files import sample_file_per_schema
from scorebook.sources.tables import SourceSchemaError, read_source
from tests.support import (
    assert_table_matches_sql,
    append_source_file,
    make_game_line,
    get_physical_plan,
    make_player,
    collect_sorted_rows,
    salary,
)


@pytest.fixture
def league(sources):
    return sources(
        raw_game_stats=[make_game_line()],
        raw_players=[make_player("P1", "Pitcher")],
        raw_salaries=[salary()],
    )


def get_latest_versions(warehouse):
    return {
        table.stored_name: warehouse.folder(MART, table.stored_name).latest()
        for table in MART_TABLES
    }


def test_build_publishes_views_tables_and_audit_tables(spark, small_league, target):
    warehouse_build(spark, small_league, target=target)
    for model in MODELS.values():
        table_name = f"{model.layer}.{model.stored_name}"
        assert (
            spark.catalog.getTable(table_name).tableType
            == {"view": "VIEW", "table": "EXTERNAL"}[model.materialization]
        )
        assert_table_matches_sql(
            spark.table(table_name), small_league, model.stored_name
        )
    assert len({test.name for test in DATA_TESTS}) == 51
    assert all(spark.catalog.tableExists(f"audit.{test.name}") for test in DATA_TESTS)


def test_invalid_source_schema_fails_build_before_publishing(spark, league, target):
    pq.write_table(
        pa.table({"player_id": ["P1"], "year": ["2024"]}),
        f"{league}/raw_salaries.parquet/part-0.parquet",
    )
    with pytest.raises(
        SourceSchemaError, match="year is string, not int; salary is missing"
    ):
        warehouse_build(
            spark,
            league,
            target=target,
            environment="dev",
            personal_schema="dev_bad_source",
        )
    assert not any(
        spark.catalog.tableExists(f"dev_bad_source.{model.stored_name}")
        for model in MODELS.values()
    )


@pytest.mark.parametrize("file", ["a-first.parquet", "z-last.parquet"])
def test_single_file_with_invalid_schema_fails_build(spark, league, target, file):
    table_dir = f"{league}/raw_salaries.parquet"
    pq.write_table(
        pq.read_table(table_dir).drop_columns("salary"), f"{table_dir}/{file}"
    )
    with pytest.raises(SourceSchemaError, match=f"salary is missing .*{file}"):
        warehouse_build(
            spark,
            league,
            target=target,
            environment="dev",
            personal_schema="dev_bad_file",
        )
    assert not any(
        spark.catalog.tableExists(f"dev_bad_file.{model.stored_name}")
        for model in MODELS.values()
    )


def test_samples_one_file_per_schema(spark, tmp_path):
    for _ in range(3):
        append_source_file(tmp_path / "with a blank", "raw_salaries", [salary()])
    assert (
        len(
            sample_file_per_schema(
                spark, f"{tmp_path}/with a blank/raw_salaries.parquet"
            )
        )
        == 1
    )


def test_year_filter_prunes_fact_table_partitions(spark, sources, target):
    single_models.fct_player_salaries(
        spark, sources(raw_salaries=[salary(), salary(year=2023)]), target=target
    )
    season_df = spark.table("mart.fct_player_salaries").where("year = 2023")
    assert (
        re.search(r"PartitionFilters: \[[^]]*= 2023", get_physical_plan(season_df))
        and season_df.count() == 1
    )


def test_read_source_accepts_uppercase_column_names(spark, league):
    path = f"{league}/raw_salaries.parquet/part-0.parquet"
    salaries = pq.read_table(path)
    pq.write_table(
        salaries.rename_columns([name.upper() for name in salaries.column_names]), path
    )
    assert collect_sorted_rows(
        read_source(spark, league, "raw_salaries"), "player_id", "year"
    ) == [("P1", 2024)]


@pytest.mark.parametrize("schema", [None, "Mart", "two words"])
def test_dev_environment_requires_valid_personal_schema(spark, target, schema):
    with pytest.raises(ValueError):
        Warehouse(spark, target, "dev", schema)


def test_export_writes_only_selected_reports_and_is_idempotent(spark, league, target):
    for _ in range(2):
        summary_df = saved_reports_export(
            spark, league, reports=["salary_by_league_and_season"], target=target
        )
    assert collect_sorted_rows(summary_df, "report_name", "row_count") == [
        ("salary_by_league_and_season", 1)
    ]
    assert spark.table("mart.salary_by_league_and_season").count() == 1
    assert not (Path(target) / "mart" / "batting_trends_by_season").exists()
    with pytest.raises(InvalidRequest, match="Unknown report"):
        saved_reports_export(spark, league, reports=["attendance"], target=target)
