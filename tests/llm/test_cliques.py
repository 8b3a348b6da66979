"""Large clusters of near-duplicate embeddings: exact link counts at a cost that scales with cluster size, not pair count."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorebook.llm.cap_filters import unit
from scorebook.llm.cliques import find_cliques
from scorebook.llm.embedding_dedup import find_embedding_components, assign_tiles
from scorebook.session import create_local_df
from tests.llm.corpus import connected_components
from tests.support import collect_sorted_rows

DIMENSION = 16


@pytest.fixture
def crowd() -> np.ndarray:
    """Return 200 near-duplicates, borderline vectors linked to only some of them, a nearby cluster and unrelated vectors."""
    rng = np.random.default_rng(3)
    centre, orthogonal = np.linalg.qr(rng.standard_normal((DIMENSION, 2)))[0].T

    def sample_cluster(centroid, radius, count):
        return centroid + radius * unit(rng.standard_normal((count, DIMENSION)))

    neighbours = [
        sample_cluster(centre, 0.05, 200),
        sample_cluster(centre, 0.235, 30),
        sample_cluster(centre, 0.48, 30),
    ]
    return np.vstack(
        [
            *neighbours,
            sample_cluster(0.9 * centre + 0.436 * orthogonal, 0.05, 60),
            sample_cluster(0, 1, 80),
        ]
    )


def test_dense_cluster_links_match_brute_force(spark, crowd):
    vectors = np.vstack([crowd, crowd[:5], crowd[5:9]])
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    components = connected_components(len(vectors), np.argwhere(adjacency).tolist())
    vectors[-4:] *= [[1e200], [1e-200], [1e300], [1e-300]]
    embeddings_df = create_local_df(
        spark, enumerate(vectors.tolist()), "vec_id bigint, embedding array<double>"
    )
    result_df = find_embedding_components(embeddings_df, recall=1, block_vectors=32)
    expected = [
        (n, adjacency[n].sum(), min(components[n])) for n in range(len(vectors))
    ]
    assert (
        collect_sorted_rows(result_df, "vec_id", "n_links", "component_id") == expected
    )


def test_clique_contains_near_duplicates_and_no_pair_below_cosine_threshold(
    spark, crowd
):
    rows = [
        (n, vector, 2)
        for n, vector in enumerate([*crowd.tolist(), [1.0, 2.0], [-1.0, -2.0]])
    ]
    nodes_df = create_local_df(
        spark, rows, "node bigint, vector array<double>, copies bigint"
    )
    actual = collect_sorted_rows(
        find_cliques(
            nodes_df, nodes_df.select("node", F.lit(7).alias("bucket")), 0.9, crowd=32
        )
    )
    members = [node for node, _, _ in actual]
    assert set(members) >= set(range(200)) and {row[1:] for row in actual} == {
        (0, 2 * len(members) - 2)
    }
    assert (unit(crowd[members]) @ unit(crowd[members]).T).min() >= 0.9


def test_tiles_cover_each_pair_once_and_skip_intra_clique_pairs(spark):
    rows = [(n, 0 if n < 400 else None, 7) for n in range(415)]
    tiled_df = assign_tiles(
        create_local_df(spark, rows, "node bigint, clique bigint, bucket bigint"),
        block_vectors=10,
    )
    tiles = [
        tile
        for *_, tile in tiled_df.groupBy("low_block", "high_block")
        .agg(_members())
        .collect()
    ]
    pair_counts = Counter(
        (left.node, right.node)
        for tile in tiles
        for left, right in combinations(tile, 2)
        if left.block != right.block or left.is_diagonal
    )
    assert pair_counts == Counter(
        pair for pair in combinations(range(415), 2) if pair[1] >= 400
    )
    assert sum(map(len, tiles)) < 4 * len(rows) and max(map(len, tiles)) < 40


def _members():
    is_diagonal = (F.col("low_block") == F.col("high_block")).alias("is_diagonal")
    return F.sort_array(F.collect_list(F.struct("node", "block", is_diagonal)))
