"""Near-duplicate detection for embeddings using spherical-cap filters.

Identical vectors are deduplicated first. Each distinct vector is list-decoded to all filters it passes, vectors are
joined on filter id, and the candidate pairs are verified by exact cosine similarity. A pair that shares several filters
is counted only in the first. Tasks emit link counts and a spanning forest, never the pairs themselves.

Each vector passes dozens of filters, so candidates are prefiltered using 32-byte sketches. The full vector is shuffled
only to buckets where another sketch is close enough for a link. In buckets skewed by near-duplicates, vectors that are
guaranteed to link to each other form a clique and are compared only with vectors outside it.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.llm.cap_filters import (
    SKETCH_BITS,
    CapFilters,
    compute_sign_sketches,
    max_sketch_distance,
    unit,
)
from scorebook.llm.cliques import find_cliques
from scorebook.llm.components import union_components, with_connected_components
from scorebook.llm.ragged import (
    to_binary_array,
    flatten_to_bytes,
    lengths_to_parent_indices,
)
from scorebook.llm.steps import materialize_shared
from scorebook.llm.tasks import Columns, map_batches, map_groups
from scorebook.operators.joins import balanced_join
from scorebook.sinks.folders import short_lived_scratch

MIN_COSINE = 0.9
RECALL = 0.99
BLOCK_VECTORS = 1024
# The filter count scales with the data. Each vector passes dozens of filters, so a bucket holds a few hundred vectors
# at any dataset size.
_VECTORS_PER_FILTER = 8

_CONTENT_KEY = ["hash", "second_hash"]
_TILE_KEY = ["bucket", "low_block", "high_block"]


def find_embedding_components(
    embeddings_df: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = RECALL,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Find connected components of rows linked by an ``embedding`` cosine similarity of at least ``min_cosine``.

    Similarity is computed in double precision, and pairs below the threshold are never linked. A pair exactly at the
    threshold is found with probability ``recall``, and more similar pairs with higher probability. Vectors that are
    null, empty or zero, or contain a null or non-finite element, are never linked, nor are vectors of different
    dimensions. Each row counts as a vector, even if its ``vec_id`` is null or duplicated. Other columns are ignored.

    Returns:
        One row per input row with ``vec_id``; ``n_links``, the number of other rows directly linked to it;
        ``component_id``, the minimum id in its component, including its own; and ``kept``, whether it has that id.
    """
    if not (0 < min_cosine <= 1 and 0 < recall <= 1):
        raise ValueError("The cosine and the recall must be above 0 and at most 1.")
    vector = F.col("embedding").cast("array<double>")
    is_valid = F.forall(vector, lambda x: F.abs(x) < float("inf")) & F.exists(
        vector, lambda x: x != 0
    )
    vectors_df = embeddings_df.select(
        "vec_id", F.when(is_valid, vector).alias("vector")
    )
    vectors_df = vectors_df.withColumns(
        {"hash": F.xxhash64("vector"), "second_hash": F.hash("vector")}
    )

    with short_lived_scratch(embeddings_df.sparkSession):
        by_vector = vectors_df.where("vector IS NOT NULL").groupBy(
            *_CONTENT_KEY, "vector"
        )
        nodes_df = by_vector.agg(
            F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
        )
        nodes_df = materialize_shared(
            nodes_df.withColumn("node", F.monotonically_increasing_id())
        )
        links_df = materialize_shared(
            _links(nodes_df, min_cosine, recall, block_vectors)
        )
        degrees_df = links_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        components_df = with_connected_components(
            nodes_df.drop("vector"), links_df.select("node", "other")
        ).join(degrees_df, "node", "left")
        n_links = F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))
        components_df = materialize_shared(
            components_df.select(
                *_CONTENT_KEY, n_links.alias("n_links"), "component_id"
            ),
            lasting=True,
        )

    component_id = F.coalesce("component_id", "vec_id")
    return balanced_join(
        materialize_shared(vectors_df.drop("vector")),
        components_df,
        _CONTENT_KEY,
        "left",
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def assign_tiles(members_df: DataFrame, block_vectors: int) -> DataFrame:
    """Replicate the members of each ``bucket`` into tiles: block pairs keyed by ``low_block`` and ``high_block``.

    Each block is paired with itself and every other block. The exception is the largest ``clique`` of an oversized
    bucket: it gets its own negatively numbered blocks, which are paired only with the other members' blocks.
    """
    largest_clique = F.max(
        F.when(F.col("clique").isNotNull(), F.struct("count", "clique"))
    )
    counts_df = members_df.groupBy("bucket", "clique").count()
    sizes_df = counts_df.groupBy("bucket").agg(
        F.sum("count").alias("total"), largest_clique.alias("core")
    )
    core_size = F.coalesce("core.count", F.lit(0))
    layout_df = sizes_df.where(F.col("total") > block_vectors).select(
        "bucket",
        F.col("core.clique").alias("core"),
        F.ceil(core_size / block_vectors).cast("int").alias("core_blocks"),
        F.greatest(F.ceil((F.col("total") - core_size) / block_vectors), F.lit(1))
        .cast("int")
        .alias("blocks"),
    )
    joined_df = balanced_join(
        members_df, materialize_shared(layout_df), ["bucket"], "left"
    ).fillna({"core_blocks": 0, "blocks": 1})
    replicated_df = joined_df.selectExpr(
        *members_df.columns,
        "if(clique = core, -1 - pmod(hash(node), core_blocks), pmod(hash(node), blocks)) AS block",
        "explode(sequence(if(clique = core, 0, -core_blocks), blocks - 1)) AS partner",
    )
    tile_columns = {
        "low_block": F.least("block", "partner"),
        "high_block": F.greatest("block", "partner"),
    }
    return replicated_df.withColumns(tile_columns).drop("partner")


def _links(
    nodes_df: DataFrame, min_cosine: float, recall: float, block_vectors: int
) -> DataFrame:
    """Return each linked ``node`` per tile or clique, an ``other`` node in its component, and its local ``n_links``."""
    codes = {
        dimension: CapFilters.design(
            dimension, count // _VECTORS_PER_FILTER, min_cosine, recall
        )
        for dimension, count in nodes_df.groupBy(F.size("vector")).count().collect()
    }
    decode = partial(
        _assign_buckets, nodes_df.sparkSession.sparkContext.broadcast(codes)
    )
    schema = "node bigint, filters array<bigint>, sketch binary"
    decoded_df = materialize_shared(
        map_batches(nodes_df.select("node", "vector"), decode, schema)
    )

    bucket = F.explode("filters").alias("bucket")
    cliques_df = materialize_shared(
        find_cliques(
            nodes_df, decoded_df.select("node", bucket), min_cosine, block_vectors
        )
    )
    node_cliques_df = cliques_df.select("node", "clique")

    sketches_df = decoded_df.join(node_cliques_df, "node", "left").select(
        "node", "clique", "sketch", bucket
    )
    prefilter = partial(_prefilter_candidates, min_cosine=min_cosine)
    candidates_df = map_groups(
        assign_tiles(sketches_df, block_vectors),
        _TILE_KEY,
        prefilter,
        "node bigint, bucket bigint",
    )
    buckets_df = candidates_df.groupBy("node").agg(
        F.sort_array(F.collect_set("bucket")).alias("buckets")
    )
    members_df = (
        materialize_shared(
            nodes_df.join(buckets_df, "node").join(node_cliques_df, "node", "left")
        )
        .select(
            "*",
            F.posexplode("buckets").alias("place", "bucket"),
            F.size("vector").alias("dimension"),
        )
        .withColumn("earlier_filters", F.slice("buckets", 1, F.col("place")))
        .select(
            "node",
            "clique",
            "copies",
            "vector",
            "dimension",
            "bucket",
            "earlier_filters",
        )
    )
    verify = partial(_verify_candidates, min_cosine=min_cosine)
    schema = "node bigint, other bigint, n_links bigint"
    verified_df = map_groups(
        assign_tiles(members_df, block_vectors),
        [*_TILE_KEY, "dimension"],
        verify,
        schema,
    )
    return verified_df.unionByName(cliques_df.withColumnRenamed("clique", "other"))


def _assign_buckets(
    codes: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        dimensions = batch["vector"].value_lengths().to_numpy()
        for dimension in np.unique(dimensions).tolist():
            rows = batch.filter(dimensions == dimension)
            vectors = unit(_to_scaled_matrix(rows["vector"]))
            row_indices, filters = codes.value[dimension].decode(vectors)
            row_offsets = np.arange(len(rows) + 1)
            sketches = to_binary_array(
                compute_sign_sketches(vectors).ravel(), row_offsets * (SKETCH_BITS // 8)
            )
            yield rows["node"], pa.ListArray.from_arrays(
                np.searchsorted(row_indices, row_offsets), filters
            ), sketches


def _iter_tile_blocks(
    rows: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the row indices of each tile's low and high blocks, and a mask selecting each cross-clique pair once."""
    blocks, low_blocks, high_blocks = (
        rows[name].to_numpy() for name in ("block", "low_block", "high_block")
    )
    cliques = pc.coalesce(rows["clique"], rows["node"]).to_numpy()
    for start, end in pairwise(offsets.tolist()):
        low, high = (
            start + np.flatnonzero(blocks[start:end] == side[start])
            for side in (low_blocks, high_blocks)
        )
        if len(low) and len(high):
            is_pair = (
                np.less if low_blocks[start] == high_blocks[start] else np.not_equal
            )
            yield low, high, is_pair(cliques[low, None], cliques[high])


def _prefilter_candidates(
    rows: pa.RecordBatch, offsets: np.ndarray, min_cosine: float
) -> Iterator[Columns]:
    sketches = (
        flatten_to_bytes(rows["sketch"])[0].view(np.uint64).reshape(len(rows), -1).T
    )
    max_distance = max_sketch_distance(min_cosine)
    is_candidate = np.zeros(len(rows), bool)
    for low, high, pair_mask in _iter_tile_blocks(rows, offsets):
        distances = sum(
            np.bitwise_count(word[low, None] ^ word[high]).astype(np.int16)
            for word in sketches
        )
        is_close = (distances <= max_distance) & pair_mask
        is_candidate[low[is_close.any(axis=1)]] = is_candidate[
            high[is_close.any(axis=0)]
        ] = True
    yield rows.select(["node", "bucket"]).filter(is_candidate).columns


def _verify_candidates(
    rows: pa.RecordBatch, offsets: np.ndarray, min_cosine: float
) -> Iterator[Columns]:
    nodes = rows["node"].to_numpy()
    copy_counts = rows["copies"].to_numpy()
    roots = np.arange(len(rows))
    n_links = np.zeros(len(rows), np.int64)
    for low, high, pair_mask in _iter_tile_blocks(rows, offsets):
        low_vecs, high_vecs = (
            _to_scaled_matrix(rows["vector"].take(side)) for side in (low, high)
        )
        cosines = (
            low_vecs
            @ high_vecs.T
            / np.sqrt(
                np.outer(
                    (low_vecs * low_vecs).sum(axis=1),
                    (high_vecs * high_vecs).sum(axis=1),
                )
            )
        )
        left, right = np.nonzero((cosines >= min_cosine) & pair_mask)
        left, right = low[left], high[right]
        if len(left):
            is_new = ~_shares_earlier_filter(rows["earlier_filters"], left, right)
            left, right = left[is_new], right[is_new]
            np.add.at(n_links, left, copy_counts[right])
            np.add.at(n_links, right, copy_counts[left])
            union_components(roots, left, right)
    has_links = n_links > 0
    yield nodes[has_links], nodes[roots[has_links]], n_links[has_links]


def _shares_earlier_filter(
    earlier_filters: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the row pairs that share an earlier filter."""
    row_indices = np.flatnonzero(np.bincount(np.concatenate([left, right])))
    filter_lists = earlier_filters.take(row_indices)
    unique_filters, filter_indices = np.unique(
        filter_lists.flatten().to_numpy(), return_inverse=True
    )
    incidence = np.zeros((len(row_indices), len(unique_filters)), np.float32)
    incidence[
        lengths_to_parent_indices(filter_lists.value_lengths().to_numpy()),
        filter_indices,
    ] = 1
    incidence = incidence[:, incidence.sum(axis=0) > 1]
    return (incidence @ incidence.T)[
        np.searchsorted(row_indices, left), np.searchsorted(row_indices, right)
    ] > 0


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as rows, scaling each losslessly by a power of two so squaring cannot overflow."""
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
