"""Exact k-nearest neighbour search for low-dimensional data, without comparing all pairs.

1. Recursively split each group's points at quantiles until no cell holds more than CELL_SIZE points.
2. Use the distance to a point's k-th nearest neighbour in its own cell as an upper bound on its search radius.
3. Search every cell within that radius and keep the k nearest candidates.

Cells adapt to the density of the data, so the work per point does not grow with the size of its group.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import partial
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from scorebook.operators.frames import materialize
from scorebook.operators.joins import balanced_join
from scorebook.operators.sizes import ensure_size_estimate
from scorebook.session import shuffle_partitions

CELL_SIZE = 1024
# Maximum number of child cells per split. Must be a power of two.
FAN_OUT = 8

_QUANTILE_ACCURACY = 200
# Pads the search radius so that floating-point rounding cannot exclude a point on the boundary.
_ROUNDING_MARGIN = 1 + 1e-9
# Distances are computed for this many points at a time, which keeps the distance matrix in the CPU cache.
_BLOCK_ROWS = 32

# One level of the partitioning tree: left-joins rows on ``cell`` to that cell's children.
Level = Callable[[DataFrame], DataFrame]


def nearest_neighbours(
    df: DataFrame,
    group_col: str,
    key: str,
    coordinate_cols: Sequence[str],
    k: int,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Find each row's ``k`` nearest other rows in its group by Euclidean distance, or all of them if there are fewer.

    ``key`` must be unique within a group, and no column may be null. Returns the group, the key, ``neighbour``,
    ``distance`` and ``place`` (the 1-based rank).
    """
    if cell_size <= k:
        raise ValueError("A cell must have room for a point and its k neighbours.")
    axes = [f"x{axis}" for axis in range(len(coordinate_cols))]
    points = materialize(
        df.select(group_col, key, *coordinate_cols).toDF("group", "point", *axes)
    )

    # Only k + 1 points per location are needed as candidates. Any further duplicates take their neighbours from those.
    location = ["group", *axes]
    numbered = points.withColumn(
        "copy", F.row_number().over(Window.partitionBy(*location).orderBy("point"))
    )
    indexed, levels = _assign_cells(
        numbered.where(F.col("copy") <= k + 1), axes, cell_size
    )
    cutoffs = indexed.where(F.col("copy") == k + 1).select(
        *location, F.col("point").alias("last_candidate")
    )
    duplicates = (
        indexed.where(F.col("copy") <= k)
        .select(*location, F.col("point").alias("neighbour"))
        .join(cutoffs, location)
    )
    duplicate_pairs = balanced_join(
        points, ensure_size_estimate(duplicates), location
    ).where("point > last_candidate")

    pairs = _find_candidate_neighbours(indexed, levels, axes, k).union(
        duplicate_pairs.select("group", "point", "neighbour", F.lit(0.0))
    )
    rank = F.row_number().over(
        Window.partitionBy("group", "point").orderBy("distance", "neighbour")
    )
    nearest = pairs.withColumn("place", rank).where(F.col("place") <= k)
    return nearest.toDF(group_col, key, "neighbour", "distance", "place")


def _assign_cells(
    points: DataFrame, axes: Sequence[str], cell_size: int
) -> tuple[DataFrame, list[Level]]:
    """Assign each point a ``cell`` and an initial ``radius``. Return the points and the partitioning tree's levels."""
    indexed = materialize(
        points.withColumns(
            {"cell": F.col("group").cast("string"), "radius": F.lit(inf)}
        )
    )
    split_coordinate = _split_axis_coordinate(axes)
    levels = []
    while (
        not indexed.groupBy("cell").count().where(F.col("count") > cell_size).isEmpty()
    ):
        child_cells = materialize(_split_oversized_cells(indexed, axes, cell_size))
        levels.append(
            partial(
                balanced_join,
                right=child_cells,
                keys=["cell"],
                how="left",
                left_keys_from=indexed,
            )
        )
        reassigned = (
            levels[-1](indexed)
            .where(
                f"part IS NULL OR (low <= {split_coordinate} AND {split_coordinate} < high)"
            )
            .withColumns(
                {
                    "cell": F.coalesce("part", "cell"),
                    "radius": F.least("radius", "diameter"),
                }
            )
        )
        indexed = materialize(reassigned.select(*indexed.columns))
    return indexed, levels


def _split_oversized_cells(
    points: DataFrame, axes: Sequence[str], cell_size: int
) -> DataFrame:
    """Split each oversized cell along its highest-variance ``axis``.

    Returns one row per child cell (``part``), spanning ``low`` to ``high`` on that axis. The parent's ``diameter`` is
    a safe search radius for points whose child cell has too few other points.
    """
    percentiles = [step / FAN_OUT for step in range(1, FAN_OUT)]
    axis_stats = (
        F.struct(
            F.stddev_pop(x).alias("spread"),
            (F.max(x) - F.min(x)).alias("width"),
            F.lit(axis).alias("axis"),
            F.min(x).alias("least"),
            F.max(x).alias("most"),
            F.avg(x).alias("mean"),
            F.percentile_approx(x, percentiles, _QUANTILE_ACCURACY).alias("quantiles"),
        ).alias(x)
        for axis, x in enumerate(axes)
    )
    oversized = (
        points.groupBy("cell")
        .agg(F.count("*").alias("points"), *axis_stats)
        .where(F.col("points") > cell_size)
    )
    split_axis_stats = oversized.selectExpr(
        "cell",
        f"{_euclidean_norm(f'{x}.width' for x in axes)} AS diameter",
        f"inline(array(array_max(array({', '.join(axes)}))))",
        # A cell that is only slightly oversized uses every second or fourth quantile.
        f"greatest(shiftright({FAN_OUT}L, int(ceil(log2(1.1 * points / {cell_size})))), 1) AS stride",
    )
    splits = "array_distinct(filter(quantiles, (cut, index) -> cut > least AND (index + 1) % stride = 0))"
    # If most points share the minimum value, no quantile splits the cell.
    fallback = "array(if(mean > least AND mean < most, mean, most))"
    with_splits = split_axis_stats.withColumn(
        "cuts", F.expr(f"if(size({splits}) > 0, {splits}, {fallback})")
    )
    return with_splits.selectExpr(
        "*", "posexplode(array_append(cuts, double('inf'))) AS (index, high)"
    ).selectExpr(
        "cell",
        "cell || '/' || index AS part",
        "axis",
        "coalesce(get(cuts, index - 1), double('-inf')) AS low",
        "high",
        "diameter",
    )


def _find_candidate_neighbours(
    points: DataFrame, levels: Sequence[Level], axes: Sequence[str], k: int
) -> DataFrame:
    """Return candidate (point, neighbour) pairs that include each point's true ``k`` nearest neighbours."""

    def group_by_cell(df: DataFrame) -> GroupedData:
        # The rows are small but expensive to process, so adaptive query execution must not coalesce their partitions.
        return df.repartition(shuffle_partitions(df.sparkSession), "cell").groupBy(
            "cell"
        )

    tighten_radius, search_cell = _cell_functions(axes, k)
    cell_points = points.select("cell", "group", "point", *axes, "radius")
    queries = _find_cells_in_radius(
        group_by_cell(cell_points).applyInArrow(tighten_radius, cell_points.schema),
        levels,
        axes,
    )
    targets = points.select(
        *(F.col(name).alias(name) for name in ("cell", "point", *axes))
    )
    schema = points.selectExpr(
        "group", "point", "point AS neighbour", "radius AS distance"
    ).schema
    return (
        group_by_cell(queries)
        .cogroup(group_by_cell(targets))
        .applyInArrow(search_cell, schema)
        .where("point != neighbour")
    )


def _find_cells_in_radius(
    points: DataFrame, levels: Sequence[Level], axes: Sequence[str]
) -> DataFrame:
    """Return one row per point and cell within its radius. ``gap_*`` tracks the per-axis distance to the cell."""
    candidates = points.withColumns(
        {
            "cell": F.col("group").cast("string"),
            **{f"gap_{x}": F.lit(0.0) for x in axes},
        }
    )
    gaps = {
        f"gap_{x}": F.expr(
            f"if(axis = {axis}, greatest(gap_{x}, low - {x}, {x} - high), gap_{x})"
        )
        for axis, x in enumerate(axes)
    }
    for join_child_cells in levels:
        expanded = join_child_cells(candidates).withColumns(
            {"cell": F.coalesce("part", "cell"), **gaps}
        )
        candidates = expanded.where(f"{_euclidean_norm(gaps)} <= radius").select(
            *candidates.columns
        )
    return candidates.drop(*gaps)


def _split_axis_coordinate(axes: Sequence[str]) -> str:
    return f"decode(axis, {', '.join(f'{axis}, {x}' for axis, x in enumerate(axes))})"


def _euclidean_norm(components: Iterable[str]) -> str:
    return f"sqrt({' + '.join(f'pow({component}, 2)' for component in components)})"


def _cell_functions(axes: Sequence[str], k: int) -> tuple[Callable, Callable]:
    """Build the per-cell Arrow UDFs. Closures are serialized by value, so executors do not need this package."""

    def find_nearest(
        queries: pa.Table, targets: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indices and distances of each query's nearest targets, up to k + 1 to allow for a self-match."""
        count = min(k + 1, targets.num_rows)
        indices = np.empty((queries.num_rows, count), dtype=int)
        distances = np.empty((queries.num_rows, count))
        columns = [(queries[x].to_numpy(), targets[x].to_numpy()) for x in axes]
        for start in range(0, queries.num_rows, _BLOCK_ROWS):
            block = slice(start, start + _BLOCK_ROWS)
            squared_distances = sum(
                np.subtract.outer(query[block], target) ** 2
                for query, target in columns
            )
            indices[block] = np.argpartition(squared_distances, count - 1, axis=1)[
                :, :count
            ]
            distances[block] = np.sqrt(
                np.take_along_axis(squared_distances, indices[block], axis=1)
            )
        return indices, distances

    def tighten_radius(cell: pa.Table) -> pa.Table:
        radius = (
            find_nearest(cell, cell)[1].max(axis=1)
            if cell.num_rows > k
            else cell["radius"].to_numpy()
        )
        return cell.set_column(
            cell.column_names.index("radius"),
            "radius",
            pa.array(radius * _ROUNDING_MARGIN),
        )

    def search_cell(queries: pa.Table, targets: pa.Table) -> pa.Table:
        indices, distances = find_nearest(queries, targets)
        within_radius = np.nonzero(distances <= queries["radius"].to_numpy()[:, None])
        pairs = queries.select(["group", "point"]).take(within_radius[0])
        pairs = pairs.append_column(
            "neighbour", targets["point"].take(indices[within_radius])
        )
        return pairs.append_column("distance", pa.array(distances[within_radius]))

    return tighten_radius, search_cell
