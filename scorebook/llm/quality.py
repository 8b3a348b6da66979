"""Document quality classifier trained with positive-unlabelled (PU) learning.

The unlabelled crawl cannot be treated as negative because most of it may be high quality. Its fraction of positives,
the class prior, is estimated first (Garg et al., 2021). The negative-class risk is then the risk on the crawl minus
the contribution of the positives, constrained to be non-negative to prevent overfitting (Kiryo et al., 2017).

Training uses every document. The crawl is split into random shards of bounded size, executors minimise the risk on
each shard from the same initial weights, and the resulting weights are averaged (McDonald et al., 2009).
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil, fsum, log, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.llm.logistic import fit_logistic, sigmoid, with_intercept
from scorebook.llm.quality_features import FEATURES, extract_quality_features
from scorebook.llm.steps import bounded_sample, materialize_shared
from scorebook.llm.tasks import Columns, map_groups, with_text_columns
from scorebook.sinks.folders import short_lived_scratch

# Maximum number of trusted documents used for training. Limits their broadcast to 6 MB.
MAX_EXAMPLES = 50_000
# Approximate maximum number of unlabelled documents per shard.
DOCUMENTS_PER_SHARD = 50_000

_RIDGE_PENALTY = 2e-5
_TRAINING_STEPS = 400
_LEARNING_RATE = 0.1
_NUM_THRESHOLDS = 200
_CONFIDENCE_LEVEL = 0.9


@dataclass(frozen=True)
class QualityModel:
    """Weights for FEATURES and the intercept, plus the estimated fraction of high-quality documents in the corpus."""

    weights: np.ndarray
    prior: float


class Examples(NamedTuple):
    """A feature matrix with an intercept column, and normalised sample weights (``parts``) for its rows."""

    features: np.ndarray
    parts: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch) -> "Examples":
        """Build examples from the FEATURES and ``copies`` columns, sorting rows so that sums are deterministic."""
        table = np.array(
            [rows[name].to_numpy() for name in (*FEATURES, "copies")], float
        )
        *features, copies = table[:, np.lexsort(table)]
        return cls(with_intercept(np.column_stack(features)), copies / copies.sum())


def fit_quality_model(
    docs: DataFrame,
    trusted: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    share_documents: int = DOCUMENTS_PER_SHARD,
) -> QualityModel:
    """Learn from all ``docs`` as unlabelled text, and from those whose ``doc_id`` is in ``trusted`` as good.

    Of the trusted documents ``max_examples`` at most are drawn; the prior and the risk cover all unlabelled ones. Null
    and repeated ids in ``trusted`` are ignored. Without any trusted document nothing speaks against a text, and the
    model accepts all. The model does not depend on how the input is partitioned.
    """
    sampled_ids_df = bounded_sample(
        trusted.select("doc_id").dropna().distinct(), ["doc_id"], max_examples
    )
    feature_schema = ", ".join(f"{name} float" for name in FEATURES)
    with short_lived_scratch(docs.sparkSession):
        features_df = with_text_columns(
            docs.select("doc_id", "text"), _feature_columns, feature_schema
        )
        features_df = materialize_shared(features_df.drop("text"))
        positive_rows = bounded_sample(
            features_df.join(F.broadcast(sampled_ids_df), "doc_id"),
            features_df.columns,
            max_examples,
        )
        positive_rows = positive_rows.select(
            *FEATURES, F.lit(1).alias("copies")
        ).toArrow()
        if not len(positive_rows):
            return QualityModel(np.append(np.zeros(len(FEATURES)), np.inf), prior=1.0)
        positives = Examples.of(positive_rows)
        positives_bc = docs.sparkSession.sparkContext.broadcast(positives)
        shards_df = _assign_shards(features_df, share_documents)
        ranking_weights = _fit_and_average(
            shards_df, positives_bc, _fit_ranking_weights
        )
        prior = _estimate_class_prior(
            features_df, ranking_weights, positives.features @ ranking_weights
        )
        return QualityModel(
            _fit_and_average(
                shards_df,
                positives_bc,
                partial(minimise_risk, prior=prior, start=ranking_weights),
            ),
            prior,
        )


def score_quality(
    docs: DataFrame, model: QualityModel, output_col: str = "score"
) -> DataFrame:
    """Add a quality score from 0 to 1 for each full ``text`` as ``output_col``, replacing any column of that name.

    Rows are scored independently, without a shuffle. Null or blank texts carry no signal and score 0.
    """

    def score_batch(texts: pa.Array) -> Columns:
        return [
            sigmoid(with_intercept(extract_quality_features(texts)) @ model.weights)
        ]

    scored_df = with_text_columns(docs, score_batch, f"{output_col} double")
    return scored_df.withColumn(
        output_col, F.when(F.col("text").rlike(r"\S"), F.col(output_col)).otherwise(0.0)
    )


def minimise_risk(
    positives: Examples, unlabelled: Examples, prior: float, start: np.ndarray
) -> np.ndarray:
    """Fit linear weights that minimise the non-negative PU risk under sigmoid loss, using Adam with learning rate decay.

    When the estimated negative-class risk is below 0, the step increases it instead of reducing the total risk.
    """
    weights = start.copy()
    momentum = 0.0
    variance = 0.0
    for step in range(1, _TRAINING_STEPS + 1):
        positive_loss, positive_grad = _negative_class_loss(positives, weights)
        unlabelled_loss, unlabelled_grad = _negative_class_loss(unlabelled, weights)
        negative_risk = unlabelled_loss - prior * positive_loss
        negative_grad = unlabelled_grad - prior * positive_grad
        gradient = (
            negative_grad - prior * positive_grad
            if negative_risk >= 0
            else -negative_grad
        ) + _RIDGE_PENALTY * weights
        momentum = 0.9 * momentum + 0.1 * gradient
        variance = 0.99 * variance + 0.01 * gradient**2
        direction = (
            momentum / (1 - 0.9**step) / (np.sqrt(variance / (1 - 0.99**step)) + 1e-8)
        )
        weights -= _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction
    return weights


def _negative_class_loss(
    examples: Examples, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the loss when the examples are labelled negative (their weighted mean score) and its gradient."""
    scores = sigmoid(examples.features @ weights)
    return (
        examples.parts @ scores,
        (examples.parts * scores * (1 - scores)) @ examples.features,
    )


def _feature_columns(texts: pa.Array) -> Columns:
    return list(extract_quality_features(texts).T.astype(np.float32))


def _assign_shards(features_df: DataFrame, share_documents: int) -> DataFrame:
    """Assign shard ids (``share``). Duplicates are spread evenly, as one row per shard weighted by ``copies``."""
    num_shards = ceil(features_df.count() / share_documents)
    num_replicas = F.least("count", F.lit(num_shards))
    replicated_df = (
        features_df.groupBy(*FEATURES)
        .count()
        .withColumn("turn", F.explode(F.sequence(F.lit(1), num_replicas)))
    )
    shard_id = F.pmod(F.hash(*FEATURES) + F.col("turn"), num_shards)
    return materialize_shared(
        replicated_df.select(
            shard_id.alias("share"),
            *FEATURES,
            (F.col("count") / num_replicas).alias("copies"),
        )
    )


def _fit_and_average(
    shards_df: DataFrame,
    positives: Broadcast,
    fit_fn: Callable[[Examples, Examples], np.ndarray],
) -> np.ndarray:
    """Fit the positives against each shard and average the model weights, weighting shards by document count."""

    def fit_shards(rows: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Columns]:
        for start, end in pairwise(offsets.tolist()):
            shard = rows[start:end]
            weights = fit_fn(positives.value, Examples.of(shard))
            yield np.arange(len(weights)), weights, np.full(
                len(weights), fsum(shard["copies"].to_pylist())
            )

    weights_df = map_groups(
        shards_df, ["share"], fit_shards, "place int, weight double, documents double"
    )
    # Sum as decimals so the result does not depend on aggregation order.
    sum_exprs = (
        F.sum(F.expr(term).cast("decimal(38, 12)"))
        for term in ("weight * documents", "documents")
    )
    _, weighted_sums, doc_counts = np.array(
        sorted(weights_df.groupBy("place").agg(*sum_exprs).collect()), float
    ).T
    return weighted_sums / doc_counts


def _fit_ranking_weights(positives: Examples, unlabelled: Examples) -> np.ndarray:
    """Fit a trusted-vs-unlabelled logistic regression. It ranks texts by quality but gives no decision threshold."""
    features, sample_weights = (
        np.concatenate(pair) for pair in zip(positives, unlabelled, strict=True)
    )
    is_trusted = np.arange(len(sample_weights)) < len(positives.parts)
    return fit_logistic(
        features, is_trusted.astype(float), sample_weights, 0.05 / len(positives.parts)
    )


def _estimate_class_prior(
    features_df: DataFrame, ranking_weights: np.ndarray, trusted_scores: np.ndarray
) -> float:
    """Estimate the prior as the fraction of all documents above a score threshold divided by that of trusted ones.

    The ratio approximates the prior when almost no negatives exceed the threshold. The threshold with the lowest upper
    confidence bound is used.
    """
    min_score = trusted_scores.min() - 1e-6
    bin_width = (np.ptp(trusted_scores) + 2e-6) / _NUM_THRESHOLDS
    shifted_score = sum(
        F.col(name) * weight for name, weight in zip(FEATURES, ranking_weights.tolist())
    ) + float(ranking_weights[-1] - min_score)
    bin_index = F.least(
        F.greatest(F.floor(shifted_score / float(bin_width)) + 1, F.lit(0)),
        F.lit(_NUM_THRESHOLDS),
    )
    bins, counts = np.array(features_df.groupBy(bin_index).count().collect()).T
    tail_counts = np.cumsum(np.bincount(bins, counts, _NUM_THRESHOLDS + 1)[::-1])[::-1]
    trusted_fractions = (
        trusted_scores[:, None] >= min_score + bin_width * np.arange(_NUM_THRESHOLDS)
    ).mean(axis=0)
    margin = sum(
        sqrt(log(4 / (1 - _CONFIDENCE_LEVEL)) / (2 * size))
        for size in (tail_counts[0], len(trusted_scores))
    )
    valid_indices = np.flatnonzero(trusted_fractions)
    corpus_fractions = tail_counts[1:][valid_indices] / tail_counts[0]
    best_index = np.argmin(
        (corpus_fractions + margin) / trusted_fractions[valid_indices]
    )
    return min(
        float(
            corpus_fractions[best_index] / trusted_fractions[valid_indices][best_index]
        ),
        1.0,
    )
