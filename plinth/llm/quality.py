"""A text quality classifier trained with positive-unlabelled (PU) learning, so it needs no negative examples.

The corpus is an unlabelled mixture of good (positive) and bad (negative) text, and trusted documents serve as
labelled positives. The class prior, the fraction of positives, is estimated first (Garg et al., 2021). The
negative risk is then the loss on the corpus minus the prior times the loss on trusted text. Training minimises
the total risk with that term clamped at zero (Kiryo et al., 2017), which prevents overfitting to the trusted rows.

Texts are read only once. Every later step aggregates small partial sums over the features of all documents.
"""

import math
import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plinth.functions.sql import lit, project
from plinth.llm.arrays import (
    distinct_per_row,
    flatten_bytes,
    to_list_array,
    sigmoid,
    offsets_to_row_indices,
)
from plinth.llm.frames import (
    map_text,
    materialize,
    hint_shuffle_hash,
    unique_column_name,
    sum_batches,
    working_tables,
)
from plinth.llm.words import NOT_SPACE, shingles, split_words

# Character classes whose relative frequency is a feature. Lower-case and non-ASCII letters make up the rest.
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t",
    "line_breaks": "\n\r",
    "stops": ".,;:",
    "exclamations": "!?",
    "quotes_and_dashes": "\"'()-",
    "markup": "/<=>[\\]_`{|}",
    "symbols": "#$%&*+@^~",
}
FEATURES = (
    *_CHARACTER_CLASSES,
    "stutter",
    "repeated_words",
    "repeated_phrases",
    "word_length",
    "length",
)

_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHARACTER_CLASSES.values(), 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)

# One weight per feature, plus the intercept.
_NUM_WEIGHTS = len(FEATURES) + 1

# The L2 regularisation strength is this value divided by the square root of the number of trusted documents.
_L2_PENALTY = 0.002
_MAX_ITERATIONS = 30
_TOLERANCE = 1e-4

# The prior is estimated from a score histogram, using a sampling error bound that fails with this probability.
_NUM_SCORE_BINS = 512
_BOUND_FAILURE_PROBABILITY = 0.1


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression weights for FEATURES and an intercept, plus the estimated fraction of good documents."""

    weights: tuple[float, ...] = (0.0,) * _NUM_WEIGHTS
    prior: float = 0.5

    def score(
        self, features_df: DataFrame, features_col: str = "features"
    ) -> DataFrame:
        """Replace a `quality_features` column with `score`, the probability that the text is good."""
        terms = (
            f"{features_col}[{i}] * {lit(weight)}"
            for i, weight in enumerate(self.weights[:-1])
        )
        logit = " + ".join([*terms, lit(self.weights[-1])])
        return features_df.withColumn(
            "score", F.expr(f"coalesce(1 / (1 + exp(-({logit}))), 0D)")
        ).drop(features_col)


class _Loss(NamedTuple):
    """Mean logistic loss of labelling rows negative, with its gradient, Hessian and the rows' mean features."""

    value: float
    gradient: np.ndarray
    curvature: np.ndarray
    mean: np.ndarray


def quality_features() -> Column:
    """Compute FEATURES from the `text` column, each roughly in [0, 1]. Null if the text is null or has no words."""
    return map_text(_extract_features, "array<float>")


def describe(docs: DataFrame) -> DataFrame:
    """Materialize (doc_id, features) for every row so that fitting and scoring can reuse the features."""
    return materialize(docs.select("doc_id", quality_features().alias("features")))


def fit_quality(
    features_df: DataFrame, trusted_df: DataFrame, prior: float | None = None
) -> QualityModel:
    """Fit a model on the output of `describe`, using rows whose `doc_id` is in `trusted_df` as labelled positives.

    Rows without words are excluded, and duplicate rows each count. If there are no trusted rows, returns an
    untrained model that scores every text 0.5.
    """
    labels = hint_shuffle_hash(
        project(trusted_df.select("doc_id").distinct(), "doc_id", mark="true")
    )
    with working_tables(features_df.sparkSession) as store:
        joined = features_df.filter("features IS NOT NULL").join(
            labels, "doc_id", "left"
        )
        train_df = store(project(joined, "features", trusted="mark IS NOT NULL"))
        num_positives = train_df.filter("trusted").count()
        if not num_positives:
            return QualityModel()
        ridge = np.diag(
            [_L2_PENALTY / math.sqrt(num_positives)] * len(FEATURES) + [1e-6]
        )
        initial_losses = _compute_losses(train_df, np.zeros(_NUM_WEIGHTS))
        if prior is None:
            prior = _estimate_prior(train_df, *initial_losses, ridge)
        return QualityModel(
            tuple(_minimise_risk(train_df, prior, initial_losses, ridge).tolist()),
            prior,
        )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` column in [0, 1]. It depends only on the full `text`, so duplicate rows get the same score.

    Null texts and texts without words score 0. Empty input produces empty output.
    """
    features_col = unique_column_name(docs)
    return model.score(docs.withColumn(features_col, quality_features()), features_col)


def _estimate_prior(
    train_df: DataFrame, positive_loss: _Loss, corpus_loss: _Loss, ridge: np.ndarray
) -> float:
    """Estimate the class prior from the upper tails of the corpus and trusted score distributions.

    Above a threshold that no negative reaches, the fraction of corpus rows equals the prior times the fraction
    of trusted rows. Scores come from the linear discriminant between the two. The selected threshold minimises
    the upper confidence bound on the ratio of the fractions.
    """
    second_moment = 4 * corpus_loss.curvature + ridge
    direction = np.linalg.solve(second_moment, positive_loss.mean - corpus_loss.mean)
    direction /= math.sqrt(direction @ second_moment @ direction) or 1

    def compute_histograms(batch: pa.RecordBatch) -> np.ndarray:
        features, is_trusted = _to_design_matrix(batch)
        bins = np.minimum(
            (sigmoid(features @ direction) * _NUM_SCORE_BINS).astype(int),
            _NUM_SCORE_BINS - 1,
        )
        return np.stack(
            [
                np.bincount(subset, minlength=_NUM_SCORE_BINS)
                for subset in (bins[is_trusted], bins)
            ]
        )

    tail_counts = sum_batches(
        train_df, compute_histograms, np.zeros((2, _NUM_SCORE_BINS), np.int64)
    )[:, ::-1].cumsum(1)
    totals = tail_counts[:, -1:]
    positive_fraction, corpus_fraction = (tail_counts / totals)[:, tail_counts[0] > 0]
    error_bound = np.sqrt(math.log(4 / _BOUND_FAILURE_PROBABILITY) / (2 * totals)).sum()
    best_index = np.argmin((corpus_fraction + error_bound) / positive_fraction)
    return float(
        np.clip(
            corpus_fraction[best_index] / positive_fraction[best_index], 0.001, 0.999
        )
    )


def _minimise_risk(
    train_df: DataFrame, prior: float, losses: tuple[_Loss, _Loss], ridge: np.ndarray
) -> np.ndarray:
    """Minimise the convex objective positive risk + max(0, negative risk) + L2 penalty with Newton's method.

    Each step solves its quadratic model exactly. The Lagrange `multiplier` is 1 if the negative risk stays above
    zero, 0 if it stays below zero, and in between if the step ends at the non-differentiable point.
    """
    best_weights = np.zeros(_NUM_WEIGHTS)
    best_risk = math.inf
    step = np.zeros(_NUM_WEIGHTS)
    multiplier = 1.0
    for _ in range(_MAX_ITERATIONS):
        weights = best_weights + step
        positive_loss, corpus_loss = losses
        negative_risk = corpus_loss.value - prior * positive_loss.value
        risk = (
            prior * (positive_loss.value - positive_loss.mean @ weights)
            + max(negative_risk, 0)
            + weights @ ridge @ weights / 2
        )
        if abs(best_risk - risk) < _TOLERANCE:
            return weights
        if risk > best_risk:
            step = step / 2
        else:
            best_weights, best_risk = weights, risk
            positive_grad = (
                prior * (positive_loss.gradient - positive_loss.mean) + ridge @ weights
            )
            negative_grad = corpus_loss.gradient - prior * positive_loss.gradient
            inv_hessian = np.linalg.inv(
                (1 - multiplier) * prior * positive_loss.curvature
                + multiplier * corpus_loss.curvature
                + ridge
            )
            grad_norm_sq = negative_grad @ inv_hessian @ negative_grad
            multiplier = float(
                np.clip(
                    (negative_risk - negative_grad @ inv_hessian @ positive_grad)
                    / max(grad_norm_sq, 1e-12),
                    0,
                    1,
                )
            )
            step = -inv_hessian @ (positive_grad + multiplier * negative_grad)
        losses = _compute_losses(train_df, best_weights + step)
    return best_weights


def _compute_losses(train_df: DataFrame, weights: np.ndarray) -> tuple[_Loss, _Loss]:
    """Compute the loss on the trusted rows and on all rows in a single pass."""

    def compute_sums(features: np.ndarray) -> np.ndarray:
        logits = features @ weights
        scores = sigmoid(logits)
        hessian = (features.T * scores * (1 - scores)) @ features
        loss = np.full(_NUM_WEIGHTS, np.logaddexp(0, logits).sum())
        return np.vstack([loss, scores @ features, features.sum(0), hessian])

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        features, is_trusted = _to_design_matrix(batch)
        return np.stack([compute_sums(features[is_trusted]), compute_sums(features)])

    # The sum of the intercept column equals the row count.
    means = (
        total / total[2, -1]
        for total in sum_batches(
            train_df, aggregate_batch, np.zeros((2, _NUM_WEIGHTS + 3, _NUM_WEIGHTS))
        )
    )
    positive_loss, corpus_loss = (
        _Loss(mean[0, 0], mean[1], mean[3:], mean[2]) for mean in means
    )
    return positive_loss, corpus_loss


def _to_design_matrix(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    features = batch["features"].flatten().to_numpy().reshape(len(batch), len(FEATURES))
    return np.column_stack([features, np.ones(len(batch))]), batch["trusted"].to_numpy(
        zero_copy_only=False
    )


def _extract_features(texts: pa.Array) -> pa.Array:
    data, byte_offsets = flatten_bytes(texts)
    words = split_words(texts, NOT_SPACE)
    word_counts = np.diff(words.bounds)
    inv_word_counts = 1 / np.maximum(word_counts, 1)

    class_ids = np.frombuffer(data.tobytes().translate(_BYTE_TO_CLASS), np.uint8)
    class_counts = [
        np.bincount(text_classes, minlength=len(_CHARACTER_CLASSES) + 1)[1:]
        for text_classes in np.split(class_ids, byte_offsets[1:-1])
    ]
    class_fractions = (
        np.array(class_counts) / np.maximum(np.diff(byte_offsets), 1)[:, None]
    )

    text_indices = offsets_to_row_indices(words.bounds)
    repeats_previous = (words.hashes[1:] == words.hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    trigrams, trigram_offsets = shingles(words, 3)
    features = np.column_stack(
        [
            np.sqrt(class_fractions),
            np.bincount(text_indices[1:][repeats_previous], minlength=len(texts))
            * inv_word_counts,
            np.diff(words.bounds - distinct_per_row(words.hashes, words.bounds)[1])
            * inv_word_counts,
            np.diff(trigram_offsets - distinct_per_row(trigrams, trigram_offsets)[1])
            * inv_word_counts,
            np.log1p(
                np.bincount(text_indices, words.lengths, len(texts)) * inv_word_counts
            )
            / 3,
            np.log1p(word_counts) / 10,
        ]
    )
    feature_vectors = to_list_array(
        features.astype(np.float32).ravel(), len(FEATURES) * np.arange(len(texts) + 1)
    )
    return feature_vectors.take(pa.array(np.arange(len(texts)), mask=word_counts == 0))
