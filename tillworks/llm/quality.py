"""Grade documents by ordinal regression with a cumulative logit link (McCullagh 1980).

All grades share one weight per hashed text feature and are separated by ordered thresholds:

    P(grade >= k | text) = sigmoid(weights . features(text) - threshold_k)

The cumulative probabilities are therefore monotonic, and one model supports any grade cutoff.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length

from tillworks.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    parent_indices,
    segment_sums,
    to_lists,
)
from tillworks.llm.batches import (
    SLICE_BYTES,
    Columns,
    sliced_udf,
    slice_by_size,
    valid_text,
)
from tillworks.llm.examples import sample_labelled_documents
from tillworks.llm.optimise import dot, log_sigmoid, minimise, sigmoid
from tillworks.llm.words import lag_within_lists, split_words
from tillworks.runtime import staging

FEATURE_BITS = 18

_STEM_BYTES = 5
_ENDING_BYTES = 2
_LONG_WORD_BYTES = 15
# Word shapes map lowercase letters and non-ASCII bytes to "a", uppercase to "A" and digits to "0".
_CHAR_SHAPE_TABLE = np.arange(256, dtype=np.uint64)
_CHAR_SHAPE_TABLE[ord("a") : ord("z") + 1] = _CHAR_SHAPE_TABLE[0x80:] = ord("a")
_CHAR_SHAPE_TABLE[ord("A") : ord("Z") + 1] = ord("A")
_CHAR_SHAPE_TABLE[ord("0") : ord("9") + 1] = ord("0")


@dataclass(frozen=True)
class _Features:
    """A sparse feature matrix in CSR format, with one row per text."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return segment_sums(weights.take(self.columns) * self.values, self.offsets)

    def transposed_times(self, row_weights: np.ndarray) -> np.ndarray:
        terms = np.repeat(row_weights, np.diff(self.offsets)) * self.values
        return np.bincount(self.columns, terms, 1 << FEATURE_BITS)


@dataclass(frozen=True)
class QualityModel:
    """Ordinal model where `thresholds[k]` separates `grades[k]` and `grades[k + 1]`, ascending."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def grade_probabilities(self, texts: pa.Array) -> np.ndarray:
        features = _extract_features(texts)
        scores = np.where(
            np.diff(features.offsets) > 0, features.times(self.weights), -np.inf
        )
        tail_probs = sigmoid(scores[:, None] - self.thresholds)
        return np.abs(np.diff(tail_probs, prepend=1, append=0))


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    *,
    max_examples: int = 10_000,
    max_bytes: int = 16 << 20,
    penalty: float = 0.03,
    max_steps: int = 100,
) -> QualityModel:
    """Fit the model to `ratings`, a table of `doc_id` and an integer `grade`; higher is better.

    Training runs on the driver on a random sample of whole texts, capped at `max_examples` rows and
    `max_bytes` in total. The loss is the summed log loss plus `penalty` / 2 times the squared L2
    norm of the weights. See `sample_labelled_documents` for how irregular rows are handled. If the
    sample has only one grade, the model always predicts it; if it is empty, the model predicts 0.
    """
    with staging(docs.sparkSession) as materialise:
        sample = materialise(
            sample_labelled_documents(docs, ratings, "grade", max_examples)
        )
        sample = sample.filter(octet_length("text") <= max_bytes)
        sizes = sample.select("draw", octet_length("text").alias("size"))
        # The unpartitioned window is safe: it holds one size per example of the bounded sample.
        cumulative_sizes = sizes.withColumn(
            "filled", F.sum("size").over(Window.orderBy("draw"))
        )
        cutoff = (
            cumulative_sizes.filter(col("filled") <= max_bytes)
            .agg(F.max("draw"))
            .first()[0]
        )
        examples = sample.filter(col("draw") <= lit(cutoff)).toArrow().sort_by("draw")

    grades, grade_indices = np.unique(examples["label"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        constant_grade = grades if len(grades) else np.zeros(1, int)
        return QualityModel(constant_grade, np.zeros(0), np.zeros(1 << FEATURE_BITS))
    texts = examples["text"].combine_chunks()
    slices = slice_by_size(pc.binary_length(texts), SLICE_BYTES)
    batches = [
        (_extract_features(texts[batch_slice]), grade_indices[batch_slice])
        for batch_slice in slices
    ]
    return QualityModel(
        grades, *_fit(batches, np.bincount(grade_indices), penalty, max_steps)
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    min_grade: int,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return `doc_id`, `expected_grade`, `tail_probability`, `grade_probabilities` and `keep`.

    The tail probability is P(grade >= `min_grade`), and `keep` is true for rows where it is at
    least `min_probability`. Null or blank text gets the lowest grade with probability 1. Null or
    duplicate ids pass through.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> Columns:
        grades = broadcast_model.value.grades
        probs = broadcast_model.value.grade_probabilities(texts)
        tail_probs = np.minimum(probs[:, grades >= min_grade].sum(axis=1), 1)
        offsets = len(grades) * np.arange(len(texts) + 1)
        return {
            "expected_grade": (probs * grades).sum(axis=1),
            "tail_probability": tail_probs,
            "grade_probabilities": to_lists(probs.ravel(), offsets),
            "keep": tail_probs >= min_probability,
        }

    schema = (
        "expected_grade double, tail_probability double, "
        "grade_probabilities array<double>, keep boolean"
    )
    scored = docs.select(
        "doc_id", sliced_udf(score_batch, schema)(valid_text()).alias("quality")
    )
    return scored.select("doc_id", "quality.*")


def _extract_features(texts: pa.Array) -> _Features:
    """Compute sqrt term frequencies of hashed words, affixes, word shapes and shape bigrams."""
    words = split_words(texts)
    hashes, offsets = words.hashes(), words.offsets
    repeats_previous = hashes == lag_within_lists(hashes, offsets)
    shape = (
        _CHAR_SHAPE_TABLE[words.heads(1)] << 9
        | _CHAR_SHAPE_TABLE[words.tails(1)] << 1
        | repeats_previous
    )
    feature_groups = [
        hashes,
        words.heads(_STEM_BYTES),
        words.tails(_ENDING_BYTES),
        shape << 4 | np.minimum(words.lengths, _LONG_WORD_BYTES).view(np.uint64),
        shape << 17 | lag_within_lists(shape, offsets),
    ]
    seeds = np.arange(1, len(feature_groups) + 1, dtype=np.uint64) * GOLDEN_GAMMA
    row_bits = parent_indices(offsets) << FEATURE_BITS
    flat_indices = [
        row_bits | (mix64(group + seed) >> 64 - FEATURE_BITS).view(np.int64)
        for group, seed in zip(feature_groups, seeds)
    ]
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows = flat_indices >> FEATURE_BITS
    return _Features(
        (flat_indices & (1 << FEATURE_BITS) - 1).astype(np.int32),
        np.sqrt(counts / np.diff(offsets)[rows]).astype(np.float32),
        np.searchsorted(rows, np.arange(len(offsets))),
    )


def _fit(
    batches: Sequence[tuple[_Features, np.ndarray]],
    grade_counts: np.ndarray,
    penalty: float,
    max_steps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Maximise the penalised likelihood. Threshold gaps are fit in log space to stay positive."""
    n_thresholds = len(grade_counts) - 1
    n_examples = grade_counts.sum()

    def unpack_thresholds(params: np.ndarray) -> np.ndarray:
        return np.cumsum([params[0], *np.exp(params[1:n_thresholds])])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[n_thresholds:]
        thresholds = np.array([-np.inf, *unpack_thresholds(params), np.inf])
        # To avoid cancellation, use sigmoid(u) - sigmoid(l) = sigmoid(u) sigmoid(-l) (1 - exp(l - u)).
        gap_factors = -np.expm1(-np.diff(thresholds))
        loss = penalty / 2 * dot(weights, weights) - grade_counts @ np.log(gap_factors)
        weight_grad = penalty * weights
        threshold_grad = np.diff(grade_counts * (1 / gap_factors - 1))
        for features, grade_indices in batches:
            scores = features.times(weights)
            upper_margin = thresholds[grade_indices + 1] - scores
            lower_margin = scores - thresholds[grade_indices]
            loss -= log_sigmoid(upper_margin).sum() + log_sigmoid(lower_margin).sum()
            prob_above = sigmoid(-upper_margin)
            prob_below = sigmoid(-lower_margin)
            weight_grad += features.transposed_times(prob_above - prob_below)
            threshold_grad += np.bincount(grade_indices, prob_below, n_thresholds + 1)[
                1:
            ]
            threshold_grad -= np.bincount(grade_indices, prob_above, n_thresholds + 1)[
                :-1
            ]
        gap_grad = np.cumsum(threshold_grad[::-1])[::-1] * [
            1,
            *np.exp(params[1:n_thresholds]),
        ]
        return loss / n_examples, np.concatenate([gap_grad, weight_grad]) / n_examples

    empirical_cdf = np.cumsum(grade_counts)[:-1] / n_examples
    thresholds = np.log(empirical_cdf / (1 - empirical_cdf))
    initial_params = np.concatenate(
        [thresholds[:1], np.log(np.diff(thresholds)), np.zeros(1 << FEATURE_BITS)]
    )
    fitted_params = minimise(objective, initial_params, max_steps)
    return unpack_thresholds(fitted_params), fitted_params[n_thresholds:]
