"""Multilingual language identification with a mixture model (based on Lui, Lau and Baldwin, 2014).

Each word is assumed to come from one language, with a likelihood computed from its byte n-grams.
Expectation-maximization (EM) estimates each document's language proportions. Languages are then selected greedily in
descending order of proportion, as long as each improves the log-likelihood by more than a penalty, so a few spurious
matches do not make a document multilingual.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.llm.ragged import (
    flatten_to_bytes,
    lengths_to_offsets,
    concat_ranges,
    to_struct_lists,
    segment_sums,
)
from scorebook.llm.tasks import (
    SLICE_BYTES,
    Columns,
    map_batches,
    slice_text_batches,
    with_text_columns,
)
from scorebook.llm.words import ALPHABETIC, Words

UNDETERMINED = "und"
# The model uses 1 MB per language.
MAX_LANGUAGES = 256
# An additional language must improve the log-likelihood by this value times the log of the word count.
PENALTY = 1.0

_NGRAM_ORDERS = (1, 2, 3, 4, 5)
_BUCKET_BITS = 18
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Weight of the uniform distribution mixed into each language's n-gram bucket distribution.
_SMOOTHING = 0.01
# Likelihood floor, so that a single word, such as a name, cannot rule out a language.
_MIN_LIKELIHOOD = 1e-4
# EM has converged once no proportion changes by more than this in one iteration.
_TOLERANCE = 1e-3

_OUTPUT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, proportion: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """Trained languages, in alphabetical order, and their log-probabilities for each n-gram hash bucket."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def word_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return a (language, word) matrix of likelihoods relative to each word's most likely language."""
        scores = sum(
            segment_sums(self.log_probabilities[:, buckets], offsets)
            for buckets, offsets in _hash_ngrams(words)
        )
        # Every byte appears in n-grams of each order, so an unscaled sum would overcount the evidence.
        scores = (scores - scores.max(axis=0)) / len(_NGRAM_ORDERS)
        return np.maximum(np.exp(scores), _MIN_LIKELIHOOD)


def fit_language_model(docs_df: DataFrame) -> LanguageModel:
    """Fit a model from the n-gram counts of ``text`` per ``lang``. Rows where either is null are ignored.

    Tasks pre-aggregate their counts in a fixed-size table, which bounds the data shuffled and collected.
    """
    labeled_df = docs_df.select(
        F.col("lang").cast("string"), F.make_valid_utf8("text").alias("text")
    ).dropna(subset="lang")
    languages = sorted(
        row.lang
        for row in labeled_df.select("lang")
        .distinct()
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages.")
    partial_counts_df = map_batches(
        labeled_df,
        partial(_count_ngrams, languages=languages),
        "cell bigint, count double",
    )
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros((len(languages), 1 << _BUCKET_BITS), np.float32)
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    observed = np.flatnonzero(counts.any(axis=1))
    frequencies = counts[observed] / counts[observed].sum(axis=1, keepdims=True)
    smoothed = (1 - _SMOOTHING) * frequencies + _SMOOTHING / counts.shape[1]
    return LanguageModel(
        tuple(languages[index] for index in observed), np.log(smoothed)
    )


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, penalty: float = PENALTY
) -> DataFrame:
    """Add language predictions for each full ``text``. Rows are scored independently, without a shuffle.

    A text that is null or has no letters gets ``und``, a score of 0 and no languages, as does every text if the model
    has no languages. Ties between proportions are broken alphabetically.

    Returns:
        The input columns plus the following, which replace any of the same name: ``languages``, the selected languages
        and their word proportions in descending order; ``lang_pred``, the top language; and ``score``, its proportion.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(
        docs_df,
        lambda texts: _identify_batch(texts, broadcast_model.value, penalty),
        _OUTPUT_SCHEMA,
        F.make_valid_utf8("text"),
        slice_bytes=SLICE_BYTES // max(len(model.languages) // 8, 1),
    )


def select_mixtures(
    likelihoods: np.ndarray, weights: np.ndarray, sizes: np.ndarray, penalty: float
) -> np.ndarray:
    """Select languages greedily by penalized likelihood and return a (language, document) matrix of proportions.

    Args:
        likelihoods: Per-language likelihood of each distinct word in each document.
        weights: Term frequency of each of those words in its document.
        sizes: Number of distinct words per document. Each must be at least 1.
        penalty: See PENALTY.
    """
    n_languages = len(likelihoods)
    offsets = lengths_to_offsets(sizes)
    full_mixture, _ = fit_mixtures(
        likelihoods, weights, sizes, np.ones((n_languages, len(sizes)))
    )
    ranks = np.argsort(np.argsort(-full_mixture, axis=0, kind="stable"), axis=0)
    best_mixture = (ranks == 0).astype(float)
    best_log_lik = (
        segment_sums(np.log(likelihoods) * weights, offsets, float) * best_mixture
    ).sum(axis=0)
    min_gains = penalty * np.log1p(segment_sums(weights, offsets, float))
    active = np.arange(len(sizes))
    for n_selected in range(2, n_languages + 1):
        word_indices = concat_ranges(offsets[active], sizes[active])
        start = (full_mixture[:, active] + _TOLERANCE) * (ranks[:, active] < n_selected)
        proportions, log_lik = fit_mixtures(
            likelihoods[:, word_indices], weights[word_indices], sizes[active], start
        )
        improved = log_lik - best_log_lik[active] > min_gains[active]
        active = active[improved]
        if not len(active):
            break
        best_mixture[:, active], best_log_lik[active] = (
            proportions[:, improved],
            log_lik[improved],
        )
    return best_mixture


def fit_mixtures(
    likelihoods: np.ndarray, weights: np.ndarray, sizes: np.ndarray, start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM to convergence and return each document's language proportions and log-likelihood.

    Proportions initialized to 0 in ``start`` remain 0.
    """
    proportions = (start / start.sum(axis=0)).astype(np.float32)
    active = np.arange(len(sizes))
    active_likelihoods = likelihoods
    active_weights = weights
    while len(active):
        joint = (
            np.repeat(proportions[:, active], sizes[active], axis=1)
            * active_likelihoods
        )
        joint *= active_weights / joint.sum(axis=0)
        updated = segment_sums(joint, lengths_to_offsets(sizes[active]))
        updated /= updated.sum(axis=0)
        unconverged = np.abs(updated - proportions[:, active]).max(axis=0) > _TOLERANCE
        proportions[:, active] = updated
        if not unconverged.all():
            word_indices = np.flatnonzero(np.repeat(unconverged, sizes[active]))
            active = active[unconverged]
            active_likelihoods = active_likelihoods.take(word_indices, 1)
            active_weights = active_weights[word_indices]
    mixture_likelihoods = (np.repeat(proportions, sizes, axis=1) * likelihoods).sum(
        axis=0
    )
    return proportions, segment_sums(
        np.log(mixture_likelihoods) * weights, lengths_to_offsets(sizes), float
    )


def _identify_batch(texts: pa.Array, model: LanguageModel, penalty: float) -> Columns:
    # The last label is the "undetermined" sentinel, whose proportion is always 0.
    labels = pa.array([*model.languages, UNDETERMINED])
    proportions = np.zeros((len(texts), len(labels)))
    words = Words(texts, ALPHABETIC, fold_case=True)
    vocabulary = _normalize_words(words.vocabulary)
    doc_indices, codes, weights = words.bags()
    has_letters = pc.binary_length(vocabulary).to_numpy()[codes] > 0
    sizes = np.bincount(doc_indices[has_letters], minlength=len(texts))
    if model.languages and has_letters.any():
        likelihoods = model.word_likelihoods(vocabulary).take(
            codes[has_letters], axis=1
        )
        mixtures = select_mixtures(
            likelihoods,
            weights[has_letters].astype(np.float32),
            sizes[sizes > 0],
            penalty,
        )
        proportions[sizes > 0, :-1] = (mixtures / mixtures.sum(axis=0)).T
    scores = proportions.max(axis=1)
    top_indices = np.where(scores > 0, proportions.argmax(axis=1), len(model.languages))
    rows, selected = np.nonzero(proportions)
    selected = selected[np.lexsort((selected, -proportions[rows, selected], rows))]
    languages = to_struct_lists(
        rows,
        len(texts),
        lang=labels.take(selected),
        proportion=proportions[rows, selected],
    )
    return labels.take(top_indices), scores, languages


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], languages: list[str]
) -> Iterator[Columns]:
    counts_by_language: dict[int, np.ndarray] = {}
    for batch in slice_text_batches(batches):
        words = Words(batch["text"], ALPHABETIC, fold_case=True)
        vocabulary = _normalize_words(words.vocabulary)
        labels = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
        for language in np.unique(labels).tolist():
            word_counts = np.bincount(
                words.codes[np.repeat(labels == language, words.counts)]
            )
            word_indices = np.flatnonzero(word_counts)
            bucket_counts = counts_by_language.setdefault(
                language, np.zeros(1 << _BUCKET_BITS)
            )
            for buckets, offsets in _hash_ngrams(vocabulary.take(word_indices)):
                np.add.at(
                    bucket_counts,
                    buckets,
                    np.repeat(
                        word_counts[word_indices].astype(float), np.diff(offsets)
                    ),
                )
    for language, bucket_counts in counts_by_language.items():
        buckets = np.flatnonzero(bucket_counts)
        yield (language << _BUCKET_BITS) + buckets, bucket_counts[buckets]


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words, keeping only letters and the combining marks that follow them."""
    return pc.replace_substring_regex(
        pc.utf8_lower(words.view(pa.large_string())), r"^\PL+|[^\pL\pM]\PL*", ""
    )


def _hash_ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hash buckets and per-word offsets for each n-gram order. Words are padded with a space on both sides."""
    data, offsets = flatten_to_bytes(words, suffix=b" ")
    padded = np.concatenate(
        [np.frombuffer(b" ", np.uint8), data, np.zeros(8, np.uint8)]
    )
    byte_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = np.diff(offsets) + 1
    for order in _NGRAM_ORDERS:
        counts = np.where(lengths > 2, np.maximum(lengths - order + 1, 0), 0)
        ngrams = byte_windows[concat_ranges(offsets[:-1], counts)] & np.uint64(
            (1 << 8 * order) - 1
        )
        yield (ngrams * _HASH_MULTIPLIER >> np.uint64(64 - _BUCKET_BITS)).view(
            np.int64
        ), lengths_to_offsets(counts)
