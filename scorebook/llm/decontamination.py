"""Detect and remove benchmark contamination in training documents.

The benchmark's word n-grams are broadcast as a hash set. Every document n-gram is looked up in it, and each hit is
verified word for word, so hash collisions cannot cause false positives. Documents are not shuffled.

Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased, so matching ignores ASCII case, spacing
and punctuation. An item shorter than the window is treated as one n-gram, and an item without words matches nothing.
"""

from functools import partial
from math import ceil
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.llm.ragged import (
    interval_mask,
    distinct_pairs,
    lengths_to_parent_indices,
    concat_ranges,
)
from scorebook.llm.steps import materialize_shared
from scorebook.llm.tasks import Columns, temp_column_name, with_text_columns
from scorebook.llm.words import ALPHANUMERIC, WORD_SPANS_TYPE, Words, window_hashes

WINDOW_WORDS = 10
# Bytes of benchmark text per broadcast shard. The resulting n-gram set is about twenty times as large.
SHARD_BYTES = 4 << 20

_CONTAMINATION_SCHEMA = (
    f"n_words bigint, n_hit bigint, hit_spans {WORD_SPANS_TYPE}, item_ids array<string>"
)


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Annotate each row with the overlap between its ``text`` and a benchmark of ``item_id`` and ``text`` rows.

    A null text has no words. Rows are processed independently, so their ids may be null or duplicated. Benchmark rows
    with the same id count as one item; a row with a null id still matches words but is omitted from ``item_ids``. A
    benchmark larger than ``shard_bytes`` is matched in several passes over the documents, with the same result.

    Returns:
        The input columns plus the following, which overwrite any of the same name: ``n_words``; ``n_hit``, the number
        of words covered by a matching n-gram; ``hit_spans``, the spans of those words; and ``item_ids``, the sorted
        ids of the matching items, as strings.
    """
    matches_col = temp_column_name()
    marked_df = _with_benchmark_matches(
        docs, benchmark, window_words, shard_bytes, matches_col
    )
    return marked_df.withColumns(
        {
            name: F.col(matches_col)[name]
            for name in marked_df.schema[matches_col].dataType.names
        }
    ).drop(matches_col)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: Literal["documents", "spans"] = "documents",
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Drop the rows that ``mark_contamination`` flags, or remove only their matching spans. No columns are added."""
    if remove not in ("documents", "spans"):
        raise ValueError(f"Either documents or spans are removed, not {remove!r}.")
    matches_col = temp_column_name()
    marked_df = _with_benchmark_matches(
        docs, benchmark, window_words, shard_bytes, matches_col
    )
    if remove == "documents":
        return marked_df.where(F.col(matches_col).n_hit == 0).drop(matches_col)
    return with_text_columns(
        marked_df, _remove_spans, "text string", others=[F.col(matches_col).hit_spans]
    ).drop(matches_col)


class NgramSet:
    """An inverted index from distinct benchmark n-grams, sorted by hash, to the items that contain them."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window_words: int):
        words = _split_words(texts)
        item_lengths = np.minimum(words.counts, window_words)
        counts = np.where(item_lengths > 0, words.counts - item_lengths + 1, 0)
        item_indices = lengths_to_parent_indices(counts)
        starts = concat_ranges(words.offsets[:-1], counts)
        lengths = item_lengths[item_indices]
        self.item_ids = item_ids
        self.lengths = np.unique(lengths).tolist()
        hashes = np.zeros(len(starts), np.uint64)
        for length in self.lengths:
            hashes[lengths == length] = window_hashes(words.hashes, length)[
                starts[lengths == length]
            ]

        order = np.argsort(hashes)
        ngrams = words.joined(starts[order], lengths[order]).dictionary_encode()
        codes = ngrams.indices.to_numpy()
        self._phrases = ngrams.dictionary
        self._hashes = hashes[order][np.unique(codes, return_index=True)[1]]
        ngram_ids, self._items = distinct_pairs(codes, item_indices[order])
        self._item_offsets = np.searchsorted(
            ngram_ids, np.arange(len(self._hashes) + 1)
        )
        # Prefilter with a load factor of at most 1/16, so a single lookup rejects most non-matching n-grams.
        slot_bits = max(len(self._hashes).bit_length() + 4, 20)
        self._shift = np.uint64(64 - slot_bits)
        self._taken = np.zeros(1 << slot_bits, bool)
        self._taken[self._hashes >> self._shift] = True

    def find(self, words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and n-gram id of each verified match of the given length."""
        hashes = window_hashes(words.hashes, length)
        starts = np.flatnonzero(self._taken[(hashes >> self._shift).view(np.int64)])
        starts = starts[words.owners[starts] == words.owners[starts + length - 1]]
        lower_bounds = np.searchsorted(self._hashes, hashes[starts])
        match_counts = (
            np.searchsorted(self._hashes, hashes[starts], side="right") - lower_bounds
        )
        starts = np.repeat(starts, match_counts)
        ngram_ids = concat_ranges(lower_bounds, match_counts)
        phrases = words.joined(starts, np.full(len(starts), length))
        is_match = pc.equal(phrases, self._phrases.take(ngram_ids)).to_numpy(
            zero_copy_only=False
        )
        return starts[is_match], ngram_ids[is_match]

    def items_of(
        self, texts: np.ndarray, ngram_ids: np.ndarray, text_count: int
    ) -> pa.Array:
        """Return, for each text, the ids of the benchmark items whose n-grams it matched."""
        texts, ngram_ids = distinct_pairs(texts, ngram_ids)
        starts = self._item_offsets[ngram_ids]
        counts = self._item_offsets[ngram_ids + 1] - starts
        texts, item_indices = distinct_pairs(
            np.repeat(texts, counts), self._items[concat_ranges(starts, counts)]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(texts, np.arange(text_count + 1)),
            self.item_ids.take(item_indices),
        )


def _with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    shard_bytes: int,
    matches_col: str,
) -> DataFrame:
    """Add the struct column ``matches_col``, accumulating matches over one pass per benchmark shard."""
    if window_words < 1:
        raise ValueError("A window has at least one word.")
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    ).distinct()
    total_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    num_shards = ceil((total_bytes or 1) / shard_bytes)
    spans = F.array().cast(WORD_SPANS_TYPE)
    item_ids = F.array().cast("array<string>")
    for shard in range(num_shards):
        shard_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), num_shards) == shard
        ).toArrow()
        ngrams = NgramSet(
            shard_items["item_id"].combine_chunks(),
            shard_items["text"].combine_chunks(),
            window_words,
        )
        broadcast = docs.sparkSession.sparkContext.broadcast(ngrams)
        shard_matches_col = temp_column_name()
        docs = with_text_columns(
            docs,
            partial(_match_benchmark_shard, broadcast),
            f"{shard_matches_col} struct<{_CONTAMINATION_SCHEMA}>",
            others=[spans],
        )
        item_ids = F.sort_array(
            F.array_compact(F.array_union(item_ids, F.col(shard_matches_col).item_ids))
        )
        docs = docs.withColumn(
            matches_col, F.col(shard_matches_col).withField("item_ids", item_ids)
        ).drop(shard_matches_col)
        if shard < num_shards - 1:
            # Materialize between shards so that each worker holds only one n-gram set in memory.
            docs = materialize_shared(docs)
            broadcast.destroy()
        spans = F.col(matches_col).hit_spans
        item_ids = F.col(matches_col).item_ids
    return docs


def _match_benchmark_shard(
    broadcast: Broadcast, texts: pa.Array, earlier_spans: pa.Array
) -> Columns:
    ngrams = broadcast.value
    words = _split_words(texts)
    hit_mask = words.inside(earlier_spans)
    occurrences = [np.empty((2, 0), np.int64)]
    for length in ngrams.lengths:
        starts, ngram_ids = ngrams.find(words, length)
        hit_mask |= interval_mask(starts, starts + length, len(words))
        occurrences.append(np.stack([words.owners[starts], ngram_ids]))
    fields = {
        "n_words": words.counts,
        "n_hit": np.bincount(words.owners[hit_mask], minlength=len(texts)),
        "hit_spans": words.span_lists(hit_mask),
        "item_ids": ngrams.items_of(*np.hstack(occurrences), len(texts)),
    }
    return [pa.StructArray.from_arrays(list(fields.values()), list(fields))]


def _remove_spans(texts: pa.Array, spans: pa.Array) -> Columns:
    words = _split_words(texts)
    return [words.without(words.inside(spans))]


def _split_words(texts: pa.Array) -> Words:
    return Words(texts, ALPHANUMERIC, fold_case=True)
