"""Table sinks: the data visible to readers after writes, retries and failures."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from scorebook.operators.frames import materialize
from scorebook.session import create_local_df
from scorebook.sinks.batch_tables import AppendTable, BucketTable, SeasonTable
from scorebook.sinks.catalog import CatalogTable
from scorebook.sinks.folders import (
    get_checkpoint_root,
    short_lived_scratch,
    list_superseded_folders,
)
from scorebook.sinks.warehouse import MART, Warehouse
from tests.support import collect_sorted_rows

SCHEMA = "year int, amount bigint"


@pytest.fixture
def warehouse(spark, target):
    return Warehouse(spark, target)


@pytest.fixture
def amounts(spark):
    return lambda *rows: create_local_df(spark, rows, SCHEMA)


def add_up(rows):
    return rows.groupBy("year").sum("amount").toDF("year", "amount")


def test_batch_append_is_idempotent(spark, warehouse, amounts):
    AppendTable(warehouse, MART, "appended", SCHEMA).append(
        0, amounts((2023, 1), (None, 2))
    )
    reopened_table = AppendTable(warehouse, MART, "appended", SCHEMA)
    reopened_table.append(0, amounts((2023, 1), (None, 2)))
    reopened_table.append(1, amounts((2023, 3)))
    reopened_table.append(2, amounts())
    assert collect_sorted_rows(reopened_table.read()) == [
        (None, 2),
        (2023, 1),
        (2023, 3),
    ]
    assert collect_sorted_rows(
        spark.table("mart.appended"), "year", "amount"
    ) == collect_sorted_rows(reopened_table.read())
    assert collect_sorted_rows(reopened_table.read([2023, 23])) == [
        (2023, 1),
        (2023, 3),
    ]


def test_append_table_reopens_without_listing_catalog_partitions(
    spark, tmp_path, amounts, monkeypatch
):
    monkeypatch.delattr(CatalogTable, "partitions")
    first, second = (
        Warehouse(spark, str(tmp_path / name)) for name in ("first", "second")
    )
    for warehouse, batch_id, amount in (
        (first, 0, 1),
        (second, 0, 20),
        (first, 1, 2),
        (first, 2, 3),
    ):
        AppendTable(warehouse, MART, "relisted", SCHEMA).append(
            batch_id, amounts((2024, amount))
        )
    assert collect_sorted_rows(spark.table("mart.relisted"), "amount") == [
        (1,),
        (2,),
        (3,),
    ]


def test_merge_rewrites_only_affected_season_partitions(spark, warehouse, amounts):
    table = SeasonTable(warehouse, MART, "merged", SCHEMA)
    table.merge(1, amounts((2023, 1), (2024, 2), (None, 3)), add_up)
    unaffected_files = table.read([2023]).inputFiles()
    for _ in range(2):
        table = SeasonTable(warehouse, MART, "merged", SCHEMA)
        table.merge(2, amounts((2024, 10), (None, 10), (-5, 7)), add_up)
    assert table.read([2023]).inputFiles() == unaffected_files
    assert set(table.seasons_in(2)) == {2024, None, -5}
    assert collect_sorted_rows(table.read()) == [
        (None, 13),
        (-5, 7),
        (2023, 1),
        (2024, 12),
    ]
    assert collect_sorted_rows(
        spark.table("mart.merged"), "year", "amount"
    ) == collect_sorted_rows(table.read())


def test_merge_rewrites_only_affected_buckets(spark, warehouse):
    def merge_batch(batch_id, keys, num_buckets):
        table = BucketTable(
            warehouse, MART, "bucketed", f"key int, {SCHEMA}", "key", num_buckets
        )
        batch_df = create_local_df(
            spark, [(key, 2024, 1) for key in keys], f"key int, {SCHEMA}"
        )
        table.merge(
            batch_id,
            batch_df,
            lambda combined_df: combined_df.groupBy("key", "year").agg(
                F.sum("amount").alias("amount")
            ),
        )
        return set(table.read().inputFiles())

    files_before = merge_batch(1, range(100), num_buckets=8)
    files_after = merge_batch(2, [7], num_buckets=3)
    assert (
        len(files_before) == len(files_after) == 8
        and len(files_after - files_before) == 1
    )
    assert collect_sorted_rows(spark.table("mart.bucketed"), "key", "amount") == [
        (key, 1 + (key == 7)) for key in range(100)
    ]


def test_season_partition_can_be_emptied(warehouse, amounts):
    table = SeasonTable(warehouse, MART, "emptied", SCHEMA)
    table.replace(1, amounts((2023, 1), (2024, 2)))
    table.replace(2, amounts(), [2024])
    assert collect_sorted_rows(
        SeasonTable(warehouse, MART, "emptied", SCHEMA).read()
    ) == [(2023, 1)]


def test_merge_rejects_out_of_order_batch(warehouse, amounts):
    table = SeasonTable(warehouse, MART, "overtaken", SCHEMA)
    table.merge(2, amounts((2024, 1)), add_up)
    with pytest.raises(ValueError, match="after batch 2"):
        table.merge(1, amounts((2024, 1)), add_up)


def test_write_without_success_marker_is_ignored_and_can_be_retried(
    spark, warehouse, amounts, target
):
    writer_without_marker = amounts((2024, 99)).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer_without_marker.partitionBy("year").parquet(
        f"{target}/mart/cut_short/revision=000001-abc"
    )
    table = SeasonTable(warehouse, MART, "cut_short", SCHEMA)
    assert (
        not table.applied
        and table.read().isEmpty()
        and spark.table("mart.cut_short").isEmpty()
    )
    assert list_superseded_folders(spark, target) == []
    table.merge(1, amounts((2024, 1)), add_up)
    assert collect_sorted_rows(table.read()) == [(2024, 1)]
    assert list_superseded_folders(spark, target) == [
        f"file:{target}/mart/cut_short/revision=000001-abc"
    ]


def test_replace_table_allows_schema_change(spark, warehouse, amounts):
    warehouse.replace_table(MART, "reshaped", amounts((2024, 1)))
    warehouse.replace_table(MART, "reshaped", amounts((2024, 2)).drop("year"))
    assert collect_sorted_rows(spark.table("mart.reshaped")) == [(2,)]


def test_reopen_restores_dropped_catalog_entry(spark, warehouse, amounts):
    warehouse.replace_table(MART, "forgotten", amounts((2024, 1)))
    spark.sql("DROP TABLE mart.forgotten")
    assert (
        collect_sorted_rows(warehouse.reopen(MART, "forgotten"))
        == collect_sorted_rows(spark.table("mart.forgotten"))
        == [(2024, 1)]
    )
    with pytest.raises(FileNotFoundError):
        warehouse.reopen(MART, "never_built")


@pytest.mark.parametrize("rows", [[], [(None, 1)], [(2023, 1), (2024, 2)]])
def test_partitioned_table_is_fully_replaced_and_reopens_with_same_schema(
    spark, warehouse, amounts, rows
):
    warehouse.replace_table(MART, "by_year", amounts((2022, 9)), ["year"])
    warehouse.replace_table(MART, "by_year", amounts(*rows), ["year"])
    assert collect_sorted_rows(spark.table("mart.by_year"), "year", "amount") == rows
    reopened_df = warehouse.reopen(MART, "by_year")
    assert (
        reopened_df.dtypes == amounts().dtypes
        and collect_sorted_rows(reopened_df) == rows
    )


def test_tables_with_missing_locations_can_be_republished(
    spark, warehouse, amounts, target
):
    df = amounts((2024, 1))
    warehouse.register(MART, "stale", df.schema, f"{target}/gone")
    catalog_table = warehouse.register(
        MART, "stale_seasons", df.schema, f"{target}/gone", ["year"]
    )
    catalog_table.add_partitions({"year=2023": f"{target}/gone/year=2023"})
    warehouse.replace_table(MART, "stale", df)
    SeasonTable(warehouse, MART, "stale_seasons", SCHEMA).replace(1, df)
    assert (
        collect_sorted_rows(spark.table("mart.stale"), "year")
        == collect_sorted_rows(spark.table("mart.stale_seasons"), "year")
        == [(2024,)]
    )


def test_replace_table_does_not_overwrite_managed_table(spark, target, amounts):
    amounts((2024, 1)).write.saveAsTable("default.hand_made")
    with pytest.raises(ValueError, match="not an external table"):
        Warehouse(spark, target, "dev", "default").replace_table(
            MART, "hand_made", amounts()
        )
    assert spark.table("default.hand_made").count() == 1


def test_target_path_supports_spaces_and_quotes(spark, tmp_path, amounts):
    warehouse = Warehouse(spark, str(tmp_path / "the team's tables"))
    warehouse.replace_table(MART, "oddly_placed", amounts((2024, 1)))
    for batch_id in (1, 2):
        SeasonTable(warehouse, MART, "oddly_merged", SCHEMA).merge(
            batch_id, amounts((2024, 1)), add_up
        )
    assert collect_sorted_rows(spark.table("mart.oddly_placed"), "amount") == [(1,)]
    assert collect_sorted_rows(spark.table("mart.oddly_merged"), "amount") == [(2,)]


def test_only_replaced_folders_are_reported_as_superseded(
    spark, warehouse, amounts, target
):
    append_table = AppendTable(warehouse, MART, "a", SCHEMA)
    season_table = SeasonTable(warehouse, MART, "m", SCHEMA)
    for batch_id, batch_df in enumerate(
        [amounts((2023, 1), (2024, 1)), amounts((2024, 1))], start=1
    ):
        warehouse.replace_table(MART, "r", batch_df)
        append_table.append(batch_id, batch_df)
        season_table.merge(batch_id, batch_df, add_up)
    replaced_folders = [
        *Path(target).glob("mart/m/revision=000001-*/year=2024"),
        *Path(target).glob("mart/r/version=000001-*"),
    ]
    assert list_superseded_folders(spark, target) == [
        f"file:{folder}" for folder in replaced_folders
    ]


def test_scratch_scope_cleans_up_only_its_own_files(spark, amounts):
    outer_df = materialize(amounts((2024, 1)))
    with short_lived_scratch(spark):
        scratch_files = materialize(amounts((2024, 2))).inputFiles()
    assert scratch_files and not any(
        Path(urlparse(file).path).exists() for file in scratch_files
    )
    assert collect_sorted_rows(outer_df) == [(2024, 1)]


def test_lasting_result_is_cleaned_up_with_parent_scope(spark, amounts):
    with short_lived_scratch(spark):
        with short_lived_scratch(spark):
            result = materialize(amounts((2024, 1)), lasting=True)
        assert collect_sorted_rows(result) == [(2024, 1)]
    assert not any(Path(urlparse(file).path).exists() for file in result.inputFiles())


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=spark_context, conf={}))
