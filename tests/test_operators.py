"""Tests comparing the generic operators with reference implementations on skewed and degenerate input."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from scorebook.operators import ordered
from scorebook.operators.differences import find_changed_keys
from scorebook.operators.frames import materialize
from scorebook.operators.joins import (
    sharded_cross_join,
    balanced_join,
    flag_unmatched_keys,
    find_hot_keys,
)
from scorebook.operators.linked_values import solve_linked_values
from scorebook.operators.neighbours import nearest_neighbours
from scorebook.operators.sizes import row_position
from scorebook.session import configured, create_local_df
from tests.support import (
    NO_BROADCAST,
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows have key 0 and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id % 5000 END AS key"
    return spark.range(30_000, numPartitions=16).selectExpr(key_expr, "id")


@pytest.fixture
def lookup(spark):
    """Return a lookup table with key 0 duplicated, keys 1-50 missing, and some keys absent from `skewed`."""
    return spark.range(6000).selectExpr(
        "CASE WHEN id < 2 THEN 0 WHEN id > 50 THEN id END AS key", "id AS detail"
    )


def test_hot_keys_are_detected_unless_input_is_small(spark, skewed):
    assert find_hot_keys(skewed, ["key"]) == []
    with configured(spark, NO_BROADCAST):
        assert {row.key for row in find_hot_keys(skewed, ["key"])} == {0, None}


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("uneven", ["left", "right", "both"])
def test_salted_join_matches_plain_join(spark, skewed, lookup, how, uneven):
    # With two partitions on the right, most salted replicas of a hot left row have no match.
    left, right = (skewed, lookup) if uneven == "left" else (lookup, skewed.coalesce(2))
    with configured(spark, NO_BROADCAST):
        assert collect_sorted_rows(
            balanced_join(left, right, ["key"], how, uneven=uneven)
        ) == collect_sorted_rows(left.join(right, "key", how))


@pytest.mark.parametrize("uneven", ["left", "right"])
def test_duplicate_hot_key_rows_are_spread_across_partitions(
    spark, skewed, lookup, uneven
):
    join_inputs = (skewed.drop("id"), lookup)[:: 1 if uneven == "left" else -1]
    with configured(spark, NO_BROADCAST | {"spark.sql.adaptive.enabled": "false"}):
        joined_df = balanced_join(
            *join_inputs, ["key"], "left", uneven=uneven
        ).withColumn("task", F.spark_partition_id())
        assert len({row.task for row in joined_df.collect() if row.key == 0}) >= 4


@pytest.mark.parametrize("rows", ["different, after a shuffle", "identical, in a file"])
def test_hot_key_in_single_input_partition_is_spread_across_partitions(
    spark, skewed, lookup, rows
):
    left = (
        skewed.repartition(1)
        if "shuffle" in rows
        else materialize(skewed.drop("id").coalesce(1))
    )
    assert ("monotonically_increasing_id" in repr(row_position(left))) == (
        "file" in rows
    )
    with configured(spark, NO_BROADCAST | {"spark.sql.adaptive.enabled": "false"}):
        joined_df = balanced_join(left, lookup, ["key"]).withColumn(
            "task", F.spark_partition_id()
        )
        assert len({row.task for row in joined_df.collect() if row.key == 0}) >= 4


def test_balanced_join_respects_broadcast_threshold(spark, skewed, lookup):
    assert "BroadcastHashJoin" in get_physical_plan(
        balanced_join(skewed, lookup, ["key"])
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert "Broadcast" not in get_physical_plan(
            balanced_join(skewed, lookup, ["key"])
        )


@pytest.mark.parametrize("count", [0, 1, 2])
def test_sharded_cross_join_with_small_or_empty_right_side(spark, count):
    df = create_local_df(spark, [(1,), (1,), (None,)], "key int")
    joined_df = sharded_cross_join(df, spark.range(count), spread_by="key")
    assert_same_rows(
        joined_df.collect(),
        [
            (key, right_id)
            for key in (1, 1, None)
            for right_id in range(count) or [None]
        ],
    )


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST])
def test_unmatched_keys_are_flagged_without_duplicating_rows(spark, settings):
    df = create_local_df(spark, [(1,), (2,), (2,), (None,)], "key int")
    with configured(spark, settings):
        flagged_df = flag_unmatched_keys(
            df,
            create_local_df(spark, [(1,), (1,), (None,)], "key int"),
            "key",
            "unknown",
        )
        assert collect_sorted_rows(flagged_df) == [
            (None, False),
            (1, False),
            (2, True),
            (2, True),
        ]


def test_find_changed_keys_handles_duplicates_null_keys_and_null_values(spark):
    schema = "key int, name string, size int"
    before = [
        (1, "same", None),
        (2, "copied", 1),
        (3, "gone", 1),
        (None, None, 1),
        (5, "a", 1),
        (5, "b", 1),
    ]
    after = [
        (1, "same", None),
        *[(2, "copied", 1)] * 3,
        (None, "named", 1),
        (5, "a", 1),
        (5, "c", 2),
    ]
    assert collect_sorted_rows(
        find_changed_keys(
            *(create_local_df(spark, rows, schema) for rows in (before, after)), ["key"]
        )
    ) == [
        (None, "changed", 1, 1, "name"),
        (2, "added", 0, 2, None),
        (3, "removed", 1, 0, None),
        (5, "changed", 1, 1, "name,size"),
    ]


def test_lag_and_lead_match_window_functions_across_range_buckets(skewed):
    bucketed_df = ordered.with_range_buckets(skewed.dropna(), F.col("id"))
    assert (
        bucketed_df.where("key = 0").select(ordered.RANGE_COLUMN).distinct().count()
        == 8
    )
    actual = ordered.with_lag(bucketed_df, ["key"], "id", "id", "before")
    actual = ordered.with_lead(actual, ["key"], "id", "id", "after")
    window = Window.partitionBy("key").orderBy("id")
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        bucketed_df.select("*", F.lag("id").over(window), F.lead("id").over(window))
    )


def test_with_cume_dist_matches_window_function(spark, skewed):
    df = skewed.dropna().selectExpr("id % 2 AS half", "key - 100 AS value")
    expected = df.withColumn(
        "share", F.cume_dist().over(Window.partitionBy("half").orderBy("value"))
    )
    with configured(spark, NO_BROADCAST):
        assert collect_sorted_rows(
            ordered.with_cume_dist(df, ["half"], "value", "share")
        ) == collect_sorted_rows(expected)


def test_linked_values_converge_with_hub_node_and_extreme_edge_weight(spark):
    rng = np.random.default_rng(1)
    weights = np.triu(rng.integers(1, 4, (40, 40)) * (rng.random((40, 40)) < 0.1), 1)
    weights[0, 1:], weights[1, 2] = 20, 100_000
    weights += weights.T
    degrees = weights.sum(axis=1)
    constants = rng.uniform(1, 5, 40)
    nodes = zip(range(40), constants.tolist(), degrees.tolist(), strict=True)
    edges = [
        (src, dst, int(weights[src, dst])) for src, dst in np.argwhere(weights).tolist()
    ]
    solution_df = solve_linked_values(
        create_local_df(spark, nodes, "node int, constant double, degree bigint"),
        create_local_df(spark, edges, "node int, other int, weight bigint"),
        anchor=6,
        start=0.5,
        tolerance=1e-4,
    )
    expected = np.linalg.solve(np.diag(degrees + 6) - weights, constants)
    assert_same_rows(
        solution_df.select("node", "value").collect(),
        enumerate(expected.tolist()),
        tolerance=1e-4,
    )


def test_nearest_neighbours_are_exact_on_clustered_duplicate_and_isolated_points(spark):
    rng = np.random.default_rng(2)
    gaussian_points = rng.normal(size=(700, 3))
    duplicates = np.zeros((400, 3))
    far_cluster = rng.normal(50, 1e-3, (90, 3))
    groups = {
        1: np.vstack([gaussian_points, duplicates, far_cluster, [[1e6, 0, 0]]]),
        2: rng.integers(0, 4, (300, 3)) * [1.0, 0.0, 0.1],
        3: np.vstack([rng.random((200, 3)) * [0, 1e-6, 1e-6], [[5, 0, 0], [9, 0, 0]]]),
        4: rng.random((3, 3)),
        5: rng.random((1, 3)),
    }
    rows = [
        (group, key, *point)
        for group, points in groups.items()
        for key, point in enumerate(points.tolist())
    ]
    df = create_local_df(spark, rows, "kind int, key int, a double, b double, c double")
    actual = nearest_neighbours(
        df, "kind", "key", ["a", "b", "c"], k=5, cell_size=32
    ).collect()

    distances = {
        group: np.linalg.norm(points[:, None] - points, axis=2)
        for group, points in groups.items()
    }
    expected = [
        (group, key, rank, distance)
        for group, key, *_ in rows
        for rank, distance in enumerate(
            np.sort(distances[group][key])[1:6].tolist(), start=1
        )
    ]
    assert_same_rows(
        [(row.kind, row.key, row.place, row.distance) for row in actual], expected
    )
    assert len({row[:3] for row in actual if row.key != row.neighbour}) == len(actual)
    assert np.allclose(
        [row.distance for row in actual],
        [distances[row.kind][row.key, row.neighbour] for row in actual],
    )
