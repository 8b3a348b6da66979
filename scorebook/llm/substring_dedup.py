"""Substring deduplication: use suffix automata to remove long word spans that occur in an earlier document.

1. Assign each word window an anchor, the minimum hash of its short n-grams, so identical windows share an anchor.
   Consecutive windows with the same anchor form a passage. This step shuffles only hashes.
2. Build a reference set with one copy of each passage whose anchor occurs in multiple documents. No other passage can
   contain duplicates.
3. If the reference set is small, broadcast its automaton and match full documents against it. For a larger set that
   would cost O(documents * shards), so shard by anchor instead: each automaton sees only the passages with its anchor,
   and each distinct passage is matched once.
4. Remove the maximal matching spans that first occur in an earlier document.

Both strategies produce the same result. Passages are considered identical if their anchors and 64-bit digests match.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.llm.ragged import (
    to_binary_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_run_starts,
)
from scorebook.llm.steps import document_key, materialize_shared
from scorebook.llm.suffix_automaton import SuffixAutomaton
from scorebook.llm.tasks import (
    Columns,
    map_groups,
    map_texts,
    temp_column_name,
    with_text_columns,
)
from scorebook.llm.words import WORD_SPANS_TYPE, Words, hash_strings, window_hashes
from scorebook.operators.joins import balanced_join
from scorebook.sinks.folders import short_lived_scratch

MIN_WORDS = 50
# Broadcast threshold for the reference text. Its automaton uses about 60 times as much memory.
BROADCAST_BYTES = 1 << 20
# Maximum distinct passages in one anchor's automaton. Variants at the boundaries of a very common passage can exceed it.
SHARD_PASSAGES = 1000

_DOCUMENT_KEY = ["rank", "text_hash"]
_PASSAGE_KEY = ["anchor", "digest"]


def remove_repeated_spans(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
    shard_passages: int = SHARD_PASSAGES,
    report: str = "repeats",
) -> DataFrame:
    """Remove from ``text`` every window of ``min_words`` words that also occurs in a row with a lower ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the original input, and
    duplicates within a document are kept. Rows with the same id are not deduplicated against each other, and null ids
    sort last. All rows are returned: null texts stay null, and fully duplicated texts are left with no words.

    Returns:
        The input columns, with the remaining ``text`` in its original spacing, plus a struct column named by ``report``
        that replaces any column of that name. Its fields are ``n_words`` (input word count), ``n_removed`` and
        ``spans`` (the removed word spans).
    """
    if min_words < 1:
        raise ValueError("A window has at least one word.")
    key_cols = dict(
        zip((temp_column_name(), temp_column_name()), document_key(), strict=True)
    )
    texts = docs.select(*key_cols.values(), F.col("text").cast("string")).toDF(
        *_DOCUMENT_KEY, "text"
    )
    schema = f"text string, {report} struct<n_words: bigint, n_removed: bigint, spans: {WORD_SPANS_TYPE}>"
    with short_lived_scratch(docs.sparkSession):
        occurrences_df = _find_shared_occurrences(texts, min_words)
        reference_df = _build_reference_passages(texts, occurrences_df)
        if (
            reference_df.agg(F.sum(F.octet_length("words"))).first()[0] or 0
        ) <= broadcast_bytes:
            return _deduplicate_by_broadcast(docs, reference_df, min_words, schema)
        matches_df = _find_matches_by_shard(reference_df, min_words, shard_passages)
        span = F.struct(
            *(
                (F.col("position") + F.col(bound)).alias(bound)
                for bound in ("start", "end")
            )
        )
        duplicates_df = balanced_join(occurrences_df, matches_df, _PASSAGE_KEY).where(
            "first_rank < rank"
        )
        spans = materialize_shared(
            duplicates_df.groupBy(*_DOCUMENT_KEY)
            .agg(F.collect_list(span))
            .toDF(*_DOCUMENT_KEY, "spans"),
            lasting=True,
        )
    spans_col = temp_column_name()
    joined_df = docs.withColumns(key_cols).join(
        spans.toDF(*key_cols, spans_col), list(key_cols), "left"
    )
    return with_text_columns(
        joined_df, _remove_spans, schema, others=[F.col(spans_col)]
    ).drop(*key_cols, spans_col)


def _find_shared_occurrences(texts: DataFrame, min_words: int) -> DataFrame:
    """Return the locations of passages whose anchor occurs under more than one document id."""
    schema = "rank bigint, text_hash bigint, anchor bigint, digest bigint, position int, length int"
    occurrences_df = materialize_shared(
        map_texts(texts, partial(_extract_passages, min_words=min_words), schema)
    )
    anchors_df = occurrences_df.groupBy("anchor").agg(
        (F.min("rank") < F.max("rank")).alias("is_shared")
    )
    return materialize_shared(
        balanced_join(
            occurrences_df,
            materialize_shared(anchors_df.where("is_shared").select("anchor")),
            ["anchor"],
        )
    )


def _extract_passages(rows: pa.RecordBatch, min_words: int) -> Columns:
    words = Words(rows["text"])
    ngram_size = max(min_words // 3, 1)
    window_starts = words.windows(min_words)
    anchors = _sliding_minimum(
        window_hashes(words.hashes, ngram_size), min_words - ngram_size + 1
    )[window_starts]
    run_starts = find_run_starts(anchors, words.owners[window_starts])
    # Periodic text can keep the same anchor indefinitely. Split long runs so each passage is shorter than two windows.
    passage_counts = -(-np.diff(run_starts, append=len(window_starts)) // min_words)
    first_windows = (
        np.repeat(run_starts, passage_counts)
        + concat_ranges(np.zeros_like(passage_counts), passage_counts) * min_words
    )
    starts = window_starts[first_windows]
    lengths = np.diff(first_windows, append=len(window_starts)) + min_words - 1
    digests = hash_strings(
        to_binary_array(
            words.hashes[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )
    )
    doc_indices = words.owners[starts]
    doc_keys = (rows[name].take(doc_indices) for name in _DOCUMENT_KEY)
    return (
        *doc_keys,
        anchors[first_windows].view(np.int64),
        digests.view(np.int64),
        starts - words.offsets[doc_indices],
        lengths,
    )


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def _build_reference_passages(texts: DataFrame, occurrences_df: DataFrame) -> DataFrame:
    """Return each distinct passage with its ``words``, taken from the containing document with the lowest ``rank``."""
    first_occurrences_df = occurrences_df.groupBy(*_PASSAGE_KEY).agg(
        F.min(F.struct(*_DOCUMENT_KEY, "position", "length")).alias("first")
    )
    passage_locations = F.collect_list(
        F.struct(*_PASSAGE_KEY, "position", "length")
    ).alias("wanted")
    source_df = texts.join(
        first_occurrences_df.select(*_PASSAGE_KEY, "first.*")
        .groupBy(*_DOCUMENT_KEY)
        .agg(passage_locations),
        _DOCUMENT_KEY,
    )
    source_df = source_df.dropDuplicates(_DOCUMENT_KEY)
    return materialize_shared(
        map_texts(
            source_df,
            _extract_passage_words,
            "anchor bigint, digest bigint, rank bigint, words binary",
        )
    )


def _extract_passage_words(rows: pa.RecordBatch) -> Columns:
    words = Words(rows["text"])
    anchors, digests, positions, lengths = rows["wanted"].flatten().flatten()
    doc_indices = lengths_to_parent_indices(rows["wanted"].value_lengths().to_numpy())
    passages = words.joined(
        words.offsets[doc_indices] + positions.to_numpy(), lengths.to_numpy()
    )
    return anchors, digests, rows["rank"].take(doc_indices), passages


def _deduplicate_by_broadcast(
    docs: DataFrame, reference_df: DataFrame, min_words: int, schema: str
) -> DataFrame:
    passages = [
        (row.rank, bytes(row.words).split())
        for row in reference_df.select("rank", "words").collect()
    ]
    automaton_bc = docs.sparkSession.sparkContext.broadcast(SuffixAutomaton(passages))
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))

    def deduplicate_batch(texts: pa.Array, ranks: pa.Array) -> Columns:
        spans = [
            [
                (start, end)
                for start, end, first_rank in automaton_bc.value.matches(
                    text.split(), min_words
                )
                if first_rank < rank
            ]
            for text, rank in zip(
                texts.cast(pa.large_binary()).fill_null(b"").to_pylist(),
                ranks.to_pylist(),
            )
        ]
        return _remove_spans(texts, pa.array(spans, spans_type))

    return with_text_columns(docs, deduplicate_batch, schema, others=document_key()[:1])


def _find_matches_by_shard(
    reference_df: DataFrame, min_words: int, shard_passages: int
) -> DataFrame:
    """Return each passage's matching word spans (``start``, ``end``) and the ``first_rank`` their windows occur in."""
    anchor_skew_df = reference_df.groupBy("anchor").agg(
        (F.count("*") > shard_passages).alias("is_crowded")
    )
    flagged_df = balanced_join(
        reference_df,
        materialize_shared(anchor_skew_df.where("is_crowded")),
        ["anchor"],
        "left",
    )
    schema = "anchor bigint, digest bigint, start bigint, end bigint, first_rank bigint"
    matches_df = map_groups(
        flagged_df.where("is_crowded IS NULL"),
        ["anchor"],
        partial(_stream, min_words=min_words),
        schema,
    )
    return materialize_shared(
        matches_df.unionByName(
            _find_matches_by_window(flagged_df.where("is_crowded"), min_words)
        )
    )


def _stream(
    rows: pa.RecordBatch, offsets: np.ndarray, min_words: int
) -> Iterator[Columns]:
    ranks = rows["rank"].to_pylist()
    texts = rows["words"].to_pylist()
    matches = []
    for start, end in pairwise(offsets.tolist()):
        passages = [text.split() for text in texts[start:end]]
        automaton = SuffixAutomaton(zip(ranks[start:end], passages, strict=True))
        for row_index, words in enumerate(passages, start):
            matches += [
                (row_index, *match) for match in automaton.matches(words, min_words)
            ]
    row_indices, *match_cols = np.array(matches, np.int64).reshape(-1, 4).T
    yield rows["anchor"].take(row_indices), rows["digest"].take(
        row_indices
    ), *match_cols


def _find_matches_by_window(passages_df: DataFrame, min_words: int) -> DataFrame:
    """Find matches for skewed anchors too large for one automaton by grouping their windows across the cluster."""
    tokenized_df = passages_df.withColumn(
        "words", F.split(F.decode("words", "ISO-8859-1"), " ")
    )
    exploded_df = tokenized_df.withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.size("words") - min_words))
    )
    window_hash = F.xxhash64(F.slice("words", F.col("start") + 1, min_words))
    windows_df = materialize_shared(
        exploded_df.select(*_PASSAGE_KEY, "rank", "start", window_hash.alias("window"))
    )
    first_ranks_df = materialize_shared(
        windows_df.groupBy("anchor", "window").agg(F.min("rank").alias("first_rank"))
    )
    matches_df = balanced_join(windows_df, first_ranks_df, ["anchor", "window"])
    return matches_df.select(
        *_PASSAGE_KEY, "start", (F.col("start") + min_words).alias("end"), "first_rank"
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> Columns:
    words = Words(texts)
    is_removed = words.inside(spans)
    removed_counts = np.bincount(words.owners[is_removed], minlength=len(texts))
    report = [words.counts, removed_counts, words.span_lists(is_removed)]
    return words.without(is_removed), pa.StructArray.from_arrays(
        report, ["n_words", "n_removed", "spans"]
    )
