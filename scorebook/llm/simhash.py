"""Near-duplicate detection using SimHash fingerprints and BK-trees.

Fingerprints are deduplicated first. Each is then inserted into several trees, keyed by blocks of its bits, so that any
two within the maximum Hamming distance share a tree (Manku et al., 2007). Executors build the trees in shards of
bounded size, and each fingerprint queries the trees it belongs to. Shards are broadcast if their measured size is small
enough; otherwise each is sent only to the tasks that query it. The search finds every edge, and each task emits only a
spanning forest of the edges it finds.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.llm.bk_trees import BKForest
from scorebook.llm.components import union_components, with_connected_components
from scorebook.llm.ragged import lengths_to_offsets, concat_ranges, segment_sums
from scorebook.llm.steps import document_key, assign_blocks, materialize_shared
from scorebook.llm.tasks import (
    Columns,
    map_batches,
    map_groups,
    temp_column_name,
    with_text_columns,
)
from scorebook.llm.words import Words, hash_strings
from scorebook.operators.joins import balanced_join
from scorebook.sinks.folders import short_lived_scratch

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# Shards target half of this capacity. A shard that overflows with similar fingerprints is split into blocks this size.
SHARD_NODES = 1024
# Tree keys use more bits as the corpus grows, keeping a typical tree below this size.
_TARGET_TREE_SIZE = 64
_MAX_KEY_BLOCKS = 3

_FOREST_SCHEMA = ", ".join(f"{name} array<bigint>" for name in BKForest._fields)


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a bigint SimHash ``fingerprint``. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text shorter than ``shingle_words`` forms one shingle.
    Null texts and texts with no words have fingerprint 0.
    """
    return with_text_columns(
        docs,
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "fingerprint bigint",
    )


def find_simhash_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_nodes: int = SHARD_NODES,
) -> DataFrame:
    """Find connected components of documents, linking fingerprints that differ by at most ``max_distance`` bits.

    Every input row produces an output row, even if its id is null or duplicated. Other columns are ignored. Texts with
    no words are matched like any other text.

    Returns:
        A DataFrame with ``doc_id``, ``fingerprint`` and ``component_id`` (the component's minimum id, or null if all
        its ids are null).
    """
    components_df = _assign_components(docs, shingle_words, max_distance, shard_nodes)
    return components_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_nodes: int = SHARD_NODES,
) -> DataFrame:
    """Keep exactly one row per component from ``find_simhash_components``, preserving all columns.

    The row with the lowest id is kept, with nulls last. Ties are broken by text hash, then arbitrarily.
    """
    key_cols = dict(
        zip((temp_column_name(), temp_column_name()), document_key(), strict=True)
    )
    components_df = _assign_components(docs, shingle_words, max_distance, shard_nodes)
    canonical_keys_df = (
        components_df.groupBy("root")
        .agg(F.min("key").alias("key"))
        .select("key.*")
        .toDF(*key_cols)
    )
    deduplicated_df = (
        docs.withColumns(key_cols)
        .dropDuplicates(list(key_cols))
        .join(canonical_keys_df, list(key_cols), "left_semi")
    )
    return deduplicated_df.drop(*key_cols)


def build_blocking_masks(max_distance: int, num_fingerprints: int) -> list[int]:
    """Build signed bit masks such that any two fingerprints within ``max_distance`` match under at least one.

    At least k of ``max_distance + k`` bit blocks must be identical. A larger k produces more, smaller trees.
    """
    for num_key_blocks in range(1, _MAX_KEY_BLOCKS + 1):
        num_blocks = max_distance + num_key_blocks
        if num_fingerprints <= _TARGET_TREE_SIZE << (64 * num_key_blocks // num_blocks):
            break
    masks = [
        (1 << end) - (1 << start)
        for start, end in pairwise(64 * i // num_blocks for i in range(num_blocks + 1))
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(masks, num_key_blocks)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, shard_nodes: int
) -> DataFrame:
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise ValueError(
            "A shingle has at least one word, and the distance is from 0 to 63."
        )
    keyed_df = docs.select("doc_id", F.struct(*document_key()).alias("key"), "text")
    fingerprints_df = materialize_shared(
        with_fingerprints(keyed_df, shingle_words).drop("text")
    )
    with short_lived_scratch(docs.sparkSession):
        nodes_df = materialize_shared(
            fingerprints_df.groupBy(F.col("fingerprint").alias("node")).agg(
                F.min("doc_id").alias("first_id")
            )
        )
        edges_df = _links(nodes_df, max_distance, shard_nodes)
        components_df = with_connected_components(nodes_df, edges_df).select(
            F.col("node").alias("fingerprint"), "root", "component_id"
        )
        components_df = materialize_shared(components_df, lasting=True)
    return balanced_join(fingerprints_df, components_df, ["fingerprint"])


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> Columns:
    words = Words(texts, fold_case=True)
    shingle_lengths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(
        shingle_lengths > 0, words.counts - shingle_lengths + 1, 0
    )
    hashes = hash_strings(
        words.joined(
            concat_ranges(words.offsets[:-1], shingle_counts),
            np.repeat(shingle_lengths, shingle_counts),
        ),
        HASH_SEED,
    )
    offsets = lengths_to_offsets(shingle_counts)
    fingerprints = np.zeros(len(texts), np.uint64)
    for byte, values in enumerate(
        hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T.copy()
    ):
        for bit in range(8):
            bit_counts = segment_sums(values >> bit & 1, offsets, np.uint32)
            fingerprints |= (bit_counts > shingle_counts // 2).astype(
                np.uint64
            ) << np.uint64(8 * byte + bit)
    return [fingerprints.view(np.int64)]


def _links(nodes_df: DataFrame, max_distance: int, shard_nodes: int) -> DataFrame:
    num_nodes = nodes_df.count()
    masks = [F.lit(mask) for mask in build_blocking_masks(max_distance, num_nodes)]
    tree_keys = F.array(
        *(F.xxhash64(mask, F.col("node").bitwiseAND(mask)) for mask in masks)
    )
    num_shards = max(ceil(2 * num_nodes * len(masks) / shard_nodes), 1)
    entries_df = nodes_df.select("node", F.explode(tree_keys).alias("tree")).withColumn(
        "shard", F.pmod("tree", num_shards)
    )
    blocks_df = assign_blocks(entries_df, "shard", shard_nodes)
    forests_df = materialize_shared(
        map_groups(
            blocks_df,
            ["shard", "block"],
            _build,
            f"shard bigint, block int, {_FOREST_SCHEMA}",
        )
    )
    # Each block's fingerprints probe the trees in that block and in earlier blocks of the same shard.
    probes_df = forests_df.selectExpr(
        "shard",
        "explode(sequence(0, block)) AS block",
        "trees AS probe_trees",
        "fingerprints AS probes",
    )
    search_fn = partial(_search_forests, radius=max_distance)
    return map_batches(
        balanced_join(probes_df, forests_df, ["shard", "block"]),
        search_fn,
        "node bigint, other bigint",
    )


def _build(rows: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Columns]:
    tree_keys, nodes = (
        np.split(rows[name].to_numpy(), offsets[1:-1]) for name in ("tree", "node")
    )
    forest_arrays = zip(*map(BKForest.build, tree_keys, nodes), strict=True)
    yield rows["shard"].take(offsets[:-1]), rows["block"].take(offsets[:-1]), *map(
        list, forest_arrays
    )


def _search_forests(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[Columns]:
    for batch in batches:
        edges = []
        for row in zip(
            *batch.select(["probe_trees", "probes", *BKForest._fields]).columns,
            strict=True,
        ):
            tree_keys, probes, *forest_arrays = (cell.values.to_numpy() for cell in row)
            forest = BKForest(*forest_arrays)
            fingerprints, inverse_indices = np.unique(
                np.concatenate([probes, forest.fingerprints]), return_inverse=True
            )
            roots = np.arange(len(fingerprints))
            for probe_indices, node_indices in forest.search(tree_keys, probes, radius):
                union_components(
                    roots,
                    inverse_indices[probe_indices],
                    inverse_indices[len(probes) + node_indices],
                )
            edges.append(
                np.stack([fingerprints, fingerprints[roots]])[
                    :, fingerprints != fingerprints[roots]
                ]
            )
        yield np.hstack(edges)
