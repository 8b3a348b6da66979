"""Find cliques of similar vectors using the triangle inequality instead of pairwise comparisons.

Two vectors within half the threshold angle of a centroid are within the threshold angle of each other. A large group
of near-duplicates therefore costs one comparison per vector rather than one per pair.
"""

from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.llm.steps import materialize_shared
from scorebook.operators.frames import greatest_per_key
from scorebook.operators.joins import balanced_join

# Well above any rounding error. A vector excluded by this margin falls back to the usual pairwise comparison.
_MARGIN = 1e-9
# For norms outside this range, a double loses precision or overflows.
_SHORTEST, _LONGEST = 1e-290, 1e290


def find_cliques(
    nodes: DataFrame, memberships: DataFrame, min_cosine: float, crowd: int
) -> DataFrame:
    """Find disjoint sets of nodes in which every pair has a cosine similarity of at least ``min_cosine``.

    Each node in a bucket of more than ``crowd`` nodes is assigned to its largest bucket. Among the nodes assigned to
    a bucket, those close enough to their centroid form a clique.

    Args:
        nodes: A unique numeric ``node`` id, its non-zero ``vector``, and the number of ``copies`` it represents.
        memberships: One row per ``node`` and ``bucket`` it belongs to.

    Returns:
        One row per ``node`` in a clique, with ``clique`` (the minimum node id in it) and ``n_links`` (the total copies
        of its other members).
    """
    hot_buckets = materialize_shared(
        memberships.groupBy("bucket").count().where(F.col("count") > crowd)
    )
    assignments = greatest_per_key(
        balanced_join(memberships, hot_buckets, ["bucket"]),
        ["node"],
        ["count", "bucket"],
    )
    candidates = nodes.join(assignments, "node").withColumns(
        {"dimension": F.size("vector"), "length": _l2_norm("vector")}
    )
    candidates = materialize_shared(
        candidates.where(F.col("length").between(_SHORTEST, _LONGEST))
    )

    group_keys = ["bucket", "dimension"]
    dot_product = F.aggregate(
        F.zip_with("vector", "centre", lambda x, y: x * y),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    is_close = dot_product / F.col("length") > (
        sqrt((1 + min_cosine) / 2) + _MARGIN
    ) * _l2_norm("centre")
    matched_df = balanced_join(
        candidates,
        materialize_shared(_compute_centroids(candidates, group_keys)),
        group_keys,
    ).where(is_close)
    members = materialize_shared(matched_df.select(*group_keys, "node", "copies"))
    totals = materialize_shared(
        members.groupBy(*group_keys).agg(
            F.min("node").alias("clique"), F.sum("copies").alias("total")
        )
    )
    return balanced_join(members, totals, group_keys).selectExpr(
        "node", "clique", "total - copies AS n_links"
    )


def _compute_centroids(df: DataFrame, keys: list[str]) -> DataFrame:
    exploded_df = df.select(
        *keys, "length", F.posexplode("vector").alias("axis", "value")
    )
    means = exploded_df.groupBy(*keys, "axis").agg(
        F.avg(F.col("value") / F.col("length")).alias("mean")
    )
    return means.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("axis", "mean")))["mean"].alias("centre")
    )


def _l2_norm(vector_col: str) -> Column:
    return F.aggregate(vector_col, F.lit(0.0), lambda acc, x: F.hypot(acc, x))
