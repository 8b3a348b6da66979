"""Tests for backfilling selected season partitions of a mart without changing the others."""

from datetime import date
from pathlib import Path

import pytest
from scorebook.metrics.reports import batting_trends_by_season
from scorebook.session import create_local_df
from scorebook.sinks.folders import list_superseded_folders
from scorebook.sinks.warehouse import MART, Warehouse
from tests.support import collect_sorted_rows, salary, write_table


def make_salary_df(spark, *rows):
    return create_local_df(spark, rows, "year int, amount int")


def test_overwritten_partitions_are_recoverable_without_catalog(spark, target):
    warehouse = Warehouse(spark, target)
    warehouse.replace_table(
        MART,
        "pay",
        make_salary_df(spark, (None, 1), (2022, 2), (2023, 3), (2024, 4)),
        ["year"],
    )
    warehouse.replace_seasons(
        MART, "pay", make_salary_df(spark, (2022, 99), (2024, 40)), 2023, 2024
    )
    warehouse.replace_seasons(
        MART, "pay", make_salary_df(spark, (2024, 41), (2025, 50)), 2024, 2025
    )
    expected = [(None, 1), (2022, 2), (2024, 41), (2025, 50)]
    assert collect_sorted_rows(spark.table("mart.pay"), "year", "amount") == expected

    spark.sql("DROP TABLE mart.pay")
    assert collect_sorted_rows(Warehouse(spark, target).reopen(MART, "pay")) == expected
    assert collect_sorted_rows(spark.table("mart.pay"), "year", "amount") == expected

    superseded = [
        (Path(folder).parent.name[:14], Path(folder).name)
        for folder in list_superseded_folders(spark, target)
    ]
    assert superseded == [
        ("version=000001", "year=2023"),
        ("version=000001", "year=2024"),
        ("version=000002", "year=2024"),
    ]
    warehouse.replace_table(MART, "pay", make_salary_df(spark, (2020, 7)), ["year"])
    assert collect_sorted_rows(spark.table("mart.pay"), "year", "amount") == [(2020, 7)]
    assert [
        Path(folder).parent.name for folder in list_superseded_folders(spark, target)
    ] == ["pay"] * 3


def test_partially_written_partition_is_not_visible(spark, target):
    warehouse = Warehouse(spark, target)
    warehouse.replace_table(
        MART, "pay", make_salary_df(spark, (2023, 3), (2024, 4)), ["year"]
    )
    failing_expr = "int(if(id < 7, id, raise_error('stopped by the test'))) AS amount"
    with pytest.raises(Exception, match="stopped by the test"):
        warehouse.replace_seasons(
            MART,
            "pay",
            spark.range(0, 8, 1, 8).selectExpr("2024 AS year", failing_expr),
            2023,
            2024,
        )
    for df in (spark.table("mart.pay"), warehouse.reopen(MART, "pay")):
        assert collect_sorted_rows(df, "year", "amount") == [(2023, 3), (2024, 4)]


def test_replace_seasons_supports_empty_table(spark, target):
    warehouse = Warehouse(spark, target)
    warehouse.replace_table(MART, "pay", make_salary_df(spark), ["year"])
    assert (
        collect_sorted_rows(
            warehouse.replace_seasons(MART, "pay", make_salary_df(spark), 2024, 2024)
        )
        == []
    )
    warehouse.replace_seasons(MART, "pay", make_salary_df(spark, (2024, 4)), 2024, 2024)
    assert collect_sorted_rows(spark.table("mart.pay"), "year", "amount") == [(2024, 4)]


def test_replace_seasons_rejects_partitioning_or_schema_mismatch(spark, target):
    warehouse = Warehouse(spark, target)
    df = make_salary_df(spark, (2024, 4))
    warehouse.replace_table(MART, "pay", df)
    with pytest.raises(ValueError, match="not stored by season"):
        warehouse.replace_seasons(MART, "pay", df, 2024, 2024)
    warehouse.replace_table(MART, "pay", df, ["year"])
    with pytest.raises(ValueError, match="have changed"):
        warehouse.replace_seasons(MART, "pay", df.toDF("year", "bonus"), 2024, 2024)
