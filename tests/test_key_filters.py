"""Tests that key filters keep most rows out of the shuffle without dropping any."""

from unittest.mock import patch

import pytest

from scorebook.operators import key_filters, sizes
from scorebook.operators.frames import materialize
from scorebook.operators.key_filters import sparse_join, split_duplicate_candidates
from scorebook.session import configured
from tests.support import NO_BROADCAST, collect_sorted_rows


@pytest.fixture
def rows(spark):
    """Yield a DataFrame whose first 200 rows have duplicate or null keys."""
    with configured(spark, NO_BROADCAST):
        yield spark.range(5000).selectExpr(
            "CASE WHEN id >= 200 THEN id WHEN id >= 4 THEN id DIV 2 END AS key", "id"
        )


def test_splits_duplicate_candidates_with_few_false_positives(rows):
    unique_ids, candidate_ids = (
        [row.id for row in df.collect()]
        for df in split_duplicate_candidates(rows, ["key"])
    )
    assert sorted(unique_ids + candidate_ids) == list(range(5000))
    assert min(unique_ids) >= 200
    assert len(candidate_ids) < 300


@pytest.mark.parametrize(
    ("how", "blocks"), [("inner", 100), ("left", 100), ("left", 1)]
)
def test_sparse_join_matches_regular_join_even_with_saturated_filter(
    spark, rows, how, blocks
):
    lookup_df = spark.range(600).selectExpr(
        "nullif(id DIV 2 * 20, 40) AS key", "id AS detail"
    )
    with patch.object(key_filters, "MAX_BLOCKS", blocks):
        assert collect_sorted_rows(
            sparse_join(rows, lookup_df, ["key"], how)
        ) == collect_sorted_rows(rows.join(lookup_df, "key", how))


def test_sparse_join_rejects_mismatched_join_key_types(spark, rows):
    with pytest.raises(ValueError, match="types of key differ"):
        sparse_join(rows, spark.range(3).selectExpr("int(id) AS key"), ["key"])


def test_task_count_scales_with_input_only_inside_context_manager(spark, rows):
    materialized_df = materialize(rows)
    with configured(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}
    ):
        with patch.multiple(
            sizes, FILE_BYTES_PER_TASK=2000, SHUFFLE_BYTES_PER_TASK=100
        ), sizes.scale_tasks_to_input(materialized_df):
            assert materialized_df.distinct().rdd.getNumPartitions() > 8
        assert materialized_df.distinct().rdd.getNumPartitions() <= 8
