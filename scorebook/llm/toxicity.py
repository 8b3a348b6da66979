"""Toxic passage detection using maximal-scoring segments of word log-odds.

A document-level average can hide a few abusive sentences in a long text. Instead, each word is scored by its toxic
versus clean log-odds under a Dirichlet prior, and a linear scan finds all maximal-scoring segments. A word takes the
highest score among its terms (the word itself and its stems), so unseen inflections are also scored.

In clean text, the expected number of segments scoring above S is about ``rate * words * exp(-decay * S)`` (Karlin and
Altschul, 1990). This null model is fitted on the clean examples and gives each passage an E-value adjusted for document
length. Segment scores in excess of the chance level are summed, and logistic calibration maps the sum to a probability.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.llm.logistic import fit_logistic, sigmoid, with_intercept
from scorebook.llm.ragged import distinct_pairs, find_run_starts, to_struct_lists
from scorebook.llm.segments import find_maximal_segments
from scorebook.llm.steps import bounded_sample, materialize_shared
from scorebook.llm.tasks import Columns, map_texts, with_text_columns
from scorebook.llm.words import ALPHANUMERIC, Words, character_offsets
from scorebook.sinks.folders import short_lived_scratch

# Maximum number of labelled documents used for training.
MAX_EXAMPLES = 200_000
# Maximum lexicon size. Keeping only the most significant terms limits the broadcast to 10 MB.
MAX_TERMS = 200_000
# Dirichlet prior pseudocount, in documents per term. Shrinks the log-odds of rare terms towards 0.
PRIOR_DOCUMENTS = 2.0
# Per-word score penalty. Gives clean text a negative drift, so passages do not extend past the toxic words.
WORD_COST = 0.1
# Reporting threshold: the maximum expected number of passages scoring as high in a clean document of the same length.
MAX_E_VALUE = 0.05

_STEM_LENGTHS = (4, 5, 6, 7, 8)
_MAX_EVIDENCE = 30.0
_SLOT_BITS = 22

_PASSAGE_FIELDS = "start: bigint, end: bigint, log_odds: double, e_value: double"


@dataclass(frozen=True)
class Lexicon:
    """Terms associated with toxic documents. Out-of-vocabulary terms have log-odds of 0.

    Attributes:
        hashes: Term hashes in ascending order.
        toxic, clean: Per-class document frequency of each term.
        toxic_share: The toxic class's share of the total counts, used as the prior mean.
    """

    hashes: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray
    toxic_share: float

    def log_odds(
        self,
        term_ids: np.ndarray | slice = slice(None),
        left_out: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return each term's posterior log-odds, optionally leaving out one document of class ``left_out``."""
        toxic = self.toxic[term_ids]
        clean = self.clean[term_ids]
        if left_out is not None:
            toxic = np.maximum(toxic - left_out, 0)
            clean = np.maximum(clean - (1 - left_out), 0)
        toxic_share = self.toxic_share
        return np.log(
            (toxic / toxic_share + PRIOR_DOCUMENTS)
            / (clean / (1 - toxic_share) + PRIOR_DOCUMENTS)
        )

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of word positions and term indices for all lexicon matches."""
        hashes = _term_hashes(words).ravel()
        candidates = np.flatnonzero(self._taken[_hash_slots(hashes)])
        term_ids = np.searchsorted(self.hashes, hashes[candidates], side="right") - 1
        is_match = self.hashes[term_ids] == hashes[candidates]
        return candidates[is_match] % len(words), term_ids[is_match]

    @cached_property
    def _taken(self) -> np.ndarray:
        return np.bincount(_hash_slots(self.hashes), minlength=1 << _SLOT_BITS) > 0


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the null model of segment scores in clean text, and the logistic calibration slope and intercept."""

    lexicon: Lexicon
    rate: float
    decay: float
    curve: np.ndarray


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a model on up to ``max_examples`` documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Null ids and labels are ignored, conflicting labels for an id resolve to toxic, and texts are deduplicated. A model
    trained without toxic examples detects nothing.
    """
    labels_df = labels.where(
        F.col("doc_id").isNotNull() & F.col("toxic").cast("int").isin(0, 1)
    )
    labels_df = labels_df.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    )
    sample_df = F.broadcast(bounded_sample(labels_df, ["doc_id"], max_examples))
    texts_df = (
        docs.select("doc_id", "text")
        .join(sample_df, "doc_id")
        .select(F.make_valid_utf8("text").alias("text"), "toxic")
    )
    with short_lived_scratch(docs.sparkSession):
        train_df = materialize_shared(texts_df.distinct())
        return _calibrate(
            train_df, _reweight_toxic_counts(train_df, _build_lexicon(train_df))
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, max_e_value: float = MAX_E_VALUE
) -> DataFrame:
    """Score the full ``text`` of each row for toxicity. Rows are scored independently, without a shuffle.

    Null or empty text has no passages and receives the baseline score for zero evidence.

    Returns:
        The input columns plus the following, which replace columns of the same name: ``score``, the probability that
        the text is toxic; and ``passages``, the significant passages, each with ``start`` and ``end`` character
        offsets, ``log_odds`` and ``e_value``.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(
        docs,
        lambda texts: _score_batch(texts, broadcast_model.value, max_e_value),
        f"score double, passages array<struct<{_PASSAGE_FIELDS}>>",
        F.make_valid_utf8("text"),
    )


def _build_lexicon(train_df: DataFrame) -> Lexicon:
    """Compute document frequencies and keep the terms most significantly associated with the toxic class."""

    def count_terms(batch: pa.RecordBatch) -> Columns:
        words = _split_words(batch["text"])
        doc_indices, codes, _ = words.bags()
        sample_positions = np.empty(len(words.vocabulary), np.int64)
        sample_positions[words.codes] = np.arange(len(words))
        hashes, term_ids = np.unique(
            _term_hashes(words)[:, sample_positions], return_inverse=True
        )
        doc_indices, term_ids = distinct_pairs(doc_indices, term_ids[:, codes])
        is_toxic = batch["toxic"].to_numpy()[doc_indices] == 1
        return hashes.view(np.int64), *(
            np.bincount(term_ids[mask], minlength=len(hashes))
            for mask in (is_toxic, ~is_toxic)
        )

    sum_exprs = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    counts_df = materialize_shared(
        map_texts(train_df, count_terms, "hash bigint, toxic bigint, clean bigint")
        .groupBy("hash")
        .agg(*sum_exprs)
    )
    toxic_total, clean_total = (
        (total or 0) + 1 for total in counts_df.agg(*sum_exprs).first()
    )
    toxic_share = toxic_total / (toxic_total + clean_total)
    doc_frequency = F.col("toxic") + F.col("clean")
    association = (F.col("toxic") - toxic_share * doc_frequency) / F.sqrt(
        doc_frequency + PRIOR_DOCUMENTS
    )
    terms = (
        counts_df.where((association > 0) & (F.col("toxic") > 1))
        .orderBy(association.desc(), "hash")
        .limit(MAX_TERMS)
        .toArrow()
    )
    hashes = terms["hash"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return Lexicon(
        hashes[order],
        terms["toxic"].to_numpy()[order],
        terms["clean"].to_numpy()[order],
        toxic_share,
    )


def _reweight_toxic_counts(train_df: DataFrame, lexicon: Lexicon) -> Lexicon:
    """Recompute toxic counts, weighting each term by its squared odds relative to the document's top-scoring term.

    This suppresses benign words that happen to appear in a few toxic documents, or in many near-duplicates of one.
    """

    def compute_weights(batch: pa.RecordBatch, lexicon: Lexicon) -> Columns:
        words = _split_words(batch["text"])
        positions, term_ids = lexicon.find(words)
        doc_indices, term_ids = distinct_pairs(words.owners[positions], term_ids)
        log_odds = lexicon.log_odds(term_ids)
        max_log_odds = np.zeros(len(batch))
        np.maximum.at(max_log_odds, doc_indices, log_odds)
        # Use fixed-point weights (scaled by 1e6) so the sum is independent of aggregation order.
        return term_ids, np.rint(
            1e6 * np.exp(2 * (log_odds - max_log_odds[doc_indices]))
        ).astype(np.int64)

    weights_df = _map_with_lexicon(
        lexicon,
        train_df.where("toxic = 1"),
        compute_weights,
        "term bigint, credit bigint",
    )
    totals = weights_df.groupBy("term").agg(F.sum("credit").alias("credit")).toArrow()
    toxic_counts = np.bincount(
        totals["term"].to_numpy(),
        totals["credit"].to_numpy() / 1e6,
        len(lexicon.hashes),
    )
    keep_mask = (
        replace(lexicon, toxic=toxic_counts).log_odds(left_out=np.zeros(1)) > WORD_COST
    )
    return Lexicon(
        lexicon.hashes[keep_mask],
        toxic_counts[keep_mask],
        lexicon.clean[keep_mask],
        lexicon.toxic_share,
    )


def _calibrate(train_df: DataFrame, lexicon: Lexicon) -> ToxicityModel:
    """Fit the null model and the logistic calibration curve on leave-one-out segment scores."""

    def score_segments(batch: pa.RecordBatch, lexicon: Lexicon) -> Columns:
        words = _split_words(batch["text"])
        first_positions, _, scores = _find_toxic_segments(
            words, lexicon, batch["toxic"].to_numpy()
        )
        return (
            batch["toxic"],
            words.counts,
            pa.ListArray.from_arrays(
                np.searchsorted(first_positions, words.offsets), scores
            ),
        )

    scores_df = materialize_shared(
        _map_with_lexicon(
            lexicon,
            train_df,
            score_segments,
            "toxic int, words bigint, scores array<double>",
        )
    )
    score_sum = F.aggregate("scores", F.lit(0.0), lambda acc, score: acc + score).cast(
        "decimal(28, 6)"
    )
    clean_totals = (
        scores_df.where("toxic = 0")
        .agg(F.sum("words"), F.sum(F.size("scores")), F.sum(score_sum))
        .first()
    )
    n_words, n_segments, total_score = (float(total or 0) + 1 for total in clean_totals)
    rate = n_segments / n_words
    decay = n_segments / total_score

    log_expected = F.log(rate * F.col("words"))
    excess = F.aggregate(
        "scores",
        F.lit(0.0),
        lambda acc, score: acc + F.greatest(decay * score - log_expected, F.lit(0.0)),
    )
    evidence = F.round(F.least(F.sqrt(excess), F.lit(_MAX_EVIDENCE)), 2)
    histogram = scores_df.groupBy(evidence, "toxic").count().collect()
    # A pseudo-observation at each extreme keeps the curve increasing and well defined regardless of the labels.
    evidence, labels, counts = np.array(
        sorted([(0, 0, 1), (_MAX_EVIDENCE, 1, 1), *histogram]), float
    ).T
    return ToxicityModel(
        lexicon,
        rate,
        decay,
        fit_logistic(with_intercept(evidence), labels, counts, ridge=0.1),
    )


def _score_batch(texts: pa.Array, model: ToxicityModel, max_e_value: float) -> Columns:
    words = _split_words(texts)
    first_positions, last_positions, scores = _find_toxic_segments(words, model.lexicon)
    doc_indices = words.owners[first_positions]
    excess = model.decay * scores - np.log(model.rate * words.counts[doc_indices])
    # Under the null model, the positive excesses form a compound Poisson sum whose square root has a Gaussian tail.
    evidence = np.sqrt(np.bincount(doc_indices, np.maximum(excess, 0), len(texts)))
    probabilities = sigmoid(
        with_intercept(np.minimum(evidence, _MAX_EVIDENCE)) @ model.curve
    )

    is_significant = np.exp(-excess) <= max_e_value
    byte_offsets = np.stack(
        [
            words.text_offsets[doc_indices],
            words.starts[first_positions],
            words.ends[last_positions],
        ]
    )[:, is_significant]
    text_starts, starts, ends = character_offsets(words.data, byte_offsets)
    passages = {
        "start": starts - text_starts,
        "end": ends - text_starts,
        "log_odds": scores[is_significant],
    }
    return probabilities, to_struct_lists(
        doc_indices[is_significant],
        len(texts),
        **passages,
        e_value=np.exp(-excess[is_significant]),
    )


def _find_toxic_segments(
    words: Words, lexicon: Lexicon, labels: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return the first word position, last word position and score of each maximal-scoring segment.

    Consecutive neutral words are collapsed into a single score increment.
    """
    positions, term_ids = lexicon.find(words)
    log_odds = np.zeros(len(words))
    np.maximum.at(
        log_odds,
        positions,
        lexicon.log_odds(
            term_ids, None if labels is None else labels[words.owners[positions]]
        ),
    )
    positions = np.flatnonzero(log_odds)
    doc_indices = words.owners[positions]
    scores = log_odds[positions] - WORD_COST
    increments = (
        np.column_stack(
            [scores, -WORD_COST * (np.diff(positions, append=len(words)) - 1)]
        )
        .ravel()
        .tolist()
    )
    segments = [
        (doc_start + start // 2, doc_start + (end - 1) // 2, score)
        for doc_start, doc_end in pairwise(
            [*find_run_starts(doc_indices).tolist(), len(positions)]
        )
        for start, end, score in find_maximal_segments(
            increments[2 * doc_start : 2 * doc_end]
        )
    ]
    first_indices, last_indices, segment_scores = np.array(segments).reshape(-1, 3).T
    return (
        positions[first_indices.astype(np.int64)],
        positions[last_indices.astype(np.int64)],
        segment_scores,
    )


def _map_with_lexicon(
    lexicon: Lexicon,
    df: DataFrame,
    func: Callable[[pa.RecordBatch, Lexicon], Columns],
    output_schema: str,
) -> DataFrame:
    broadcast_lexicon = df.sparkSession.sparkContext.broadcast(lexicon)
    return map_texts(
        df, lambda batch: func(batch, broadcast_lexicon.value), output_schema
    )


def _split_words(texts: pa.Array) -> Words:
    return Words(pc.utf8_lower(texts), ALPHANUMERIC)


def _term_hashes(words: Words) -> np.ndarray:
    return np.stack([words.hashes, *map(words.stem_hashes, _STEM_LENGTHS)])


def _hash_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _SLOT_BITS)).view(np.int64)
