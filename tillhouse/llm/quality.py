"""Text quality scoring by ordinal regression with a cumulative logit link (McCullagh, 1980).

A linear model over hashed text features gives each document a latent score, and ordered thresholds
map that score to grades: P(grade > g) = sigmoid(latent score - threshold of g). The tail
probabilities are therefore monotonic in the grade, and any of them can be used to filter documents.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    EncodedWords,
    to_utf8_buffer,
    hash_strings,
    list_lengths,
    to_list_array,
    list_parent_indices,
    mix_hashes,
)
from tillhouse.llm.frames import sample_labelled_docs, select_texts, wrap_original_rows

FEATURE_BITS = 18

# Character classes for word shape features: uppercase maps to "A", digits to "0", and lowercase
# and non-ASCII bytes to "a". Punctuation and other bytes stay distinct.
_BYTE_CLASS_TABLE = np.arange(256, dtype=np.uint64)
_BYTE_CLASS_TABLE[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASS_TABLE[ord("0") : ord("9") + 1] = ord("0")
_BYTE_CLASS_TABLE[ord("a") : ord("z") + 1] = _BYTE_CLASS_TABLE[128:] = ord("a")


@dataclass(frozen=True)
class OrdinalRegressionModel:
    """A fitted model in which `thresholds[i]` separates `grades[i]` from the next higher grade."""

    grades: tuple[int, ...]
    thresholds: tuple[float, ...]
    weights: np.ndarray

    def at_least(self, grade: int, latent_score: Column) -> Column:
        """Return the probability of `grade` or higher, given a document's latent score."""
        num_lower = sum(model_grade < grade for model_grade in self.grades)
        if num_lower in (0, len(self.grades)):
            return F.lit(float(num_lower == 0))
        return 1 / (1 + F.exp(self.thresholds[num_lower - 1] - latent_score))

    def expected(self, latent_score: Column) -> Column:
        grade_pairs = zip(self.grades, self.grades[1:])
        increments = (
            (upper - lower) * self.at_least(upper, latent_score)
            for lower, upper in grade_pairs
        )
        return sum(increments, F.lit(float(self.grades[0])))


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    *,
    max_rows: int = 20_000,
    penalty: float = 0.02,
) -> OrdinalRegressionModel:
    """Fit a model to `ratings` (`doc_id`, integer `grade`) by L2-penalised maximum likelihood.

    Features are hashed on the executors for a sample of at most `max_rows` rated documents, then
    collected and fitted on the driver. Unseen grades get zero probability. If there are no ratings,
    every document gets grade 0.
    """

    def featurize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, features, values = _extract_features(batch["text"])
        counts = np.bincount(rows, minlength=len(batch))
        columns = [batch["doc_id"], batch["label"], to_list_array(features, counts)]
        names = ["doc_id", "label", "features", "values"]
        return pa.record_batch([*columns, to_list_array(values, counts)], names)

    examples = sample_labelled_docs(docs, ratings, "grade", max_rows).mapInArrow(
        lambda batches: map(featurize_batch, batches),
        "doc_id bigint, label int, features array<int>, values array<float>",
    )
    return _fit_ordinal_model(examples.toArrow().sort_by("doc_id"), penalty)


def score_quality(
    docs: DataFrame,
    model: OrdinalRegressionModel,
    min_grade: int,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return `doc_id`, `expected_grade`, `score` and `keep` for each row.

    `score` is P(grade >= `min_grade`), and `keep` is true if it is at least `min_probability`.
    A text without words is scored on its length feature alone.
    """
    latent_score = _latent_score(docs, model)
    scored = select_texts(docs).select(
        "doc_id",
        model.expected(latent_score).alias("expected_grade"),
        model.at_least(min_grade, latent_score).alias("score"),
    )
    return scored.withColumn("keep", F.col("score") >= min_probability)


def filter_by_quality(
    docs: DataFrame,
    model: OrdinalRegressionModel,
    min_grade: int,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the rows that `score_quality` would keep, preserving all columns."""
    meets_threshold = (
        model.at_least(min_grade, _latent_score(docs, model)) >= min_probability
    )
    return wrap_original_rows(docs).filter(meets_threshold).select("original.*")


def _latent_score(docs: DataFrame, model: OrdinalRegressionModel) -> Column:
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    @F.arrow_udf("double")
    def latent_score_udf(texts: pa.Array) -> pa.Array:
        rows, features, values = _extract_features(texts)
        return pa.array(
            np.bincount(rows, weights.value[features] * values, len(texts)),
            pa.float64(),
        )

    return latent_score_udf("text")


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse hashed features as (row index, feature index, value) arrays, sorted by row.

    Each word contributes its lowercased form, its shape (the classes of its first and last bytes),
    and whether it repeats the previous word. Values are square roots of relative frequencies.
    One additional feature encodes the log-scale bucket of the text's word count.
    """
    words = EncodedWords.between_spaces(texts)
    data, offsets = to_utf8_buffer(words.distinct)
    byte_classes = np.append(_BYTE_CLASS_TABLE[data], np.uint64(0))
    word_shapes = (
        byte_classes[offsets[:-1]] << np.uint64(8) | byte_classes[offsets[1:] - 1]
    )
    is_repeat = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(words.rows, prepend=-1) == 0
    )

    def hash_features(namespace: int, values: np.ndarray) -> np.ndarray:
        hashes = mix_hashes(mix_hashes(values.astype(np.uint64)) + np.uint64(namespace))
        return (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64)

    word_features = (
        hash_features(1, hash_strings(pc.utf8_lower(words.distinct)))[words.codes],
        hash_features(2, word_shapes)[words.codes],
        hash_features(3, np.arange(2))[is_repeat.view(np.uint8)],
    )
    row_bits = words.rows.astype(np.int64) << FEATURE_BITS
    keys, counts = np.unique(
        np.concatenate([row_bits | feature_ids for feature_ids in word_features]),
        return_counts=True,
    )
    rows = keys >> FEATURE_BITS
    all_rows = np.arange(len(texts))
    row_starts = np.searchsorted(rows, all_rows)
    features = np.insert(
        keys % (1 << FEATURE_BITS),
        row_starts,
        hash_features(4, np.log2(words.per_row + 1)),
    )
    values = np.insert(np.sqrt(counts / words.per_row[rows]), row_starts, 0.5)
    return (
        np.insert(rows, row_starts, all_rows),
        features.astype(np.int32),
        values.astype(np.float32),
    )


def _fit_ordinal_model(examples: pa.Table, penalty: float) -> OrdinalRegressionModel:
    grades, levels = np.unique(examples["label"].to_numpy(), return_inverse=True)
    weights = np.zeros(1 << FEATURE_BITS)
    num_thresholds = len(grades) - 1
    if num_thresholds < 1:
        return OrdinalRegressionModel(tuple(grades.tolist()) or (0,), (), weights)
    rows = list_parent_indices(list_lengths(examples["features"])).astype(np.intp)
    encoded = pc.list_flatten(examples["features"]).combine_chunks().dictionary_encode()
    active_features = encoded.dictionary.to_numpy()
    features = encoded.indices.to_numpy().astype(np.intp)
    values = pc.list_flatten(examples["values"]).to_numpy()

    def compute_thresholds(params: np.ndarray) -> np.ndarray:
        """Build increasing thresholds from an unconstrained first value and log increments."""
        return np.cumsum(np.append(params[0], np.exp(params[1:num_thresholds])))

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        coefs = params[num_thresholds:]
        latent_scores = np.bincount(rows, coefs[features] * values, len(levels))
        cutpoints = np.concatenate([[-np.inf], compute_thresholds(params), [np.inf]])
        p_at_least, p_above = (
            0.5 + 0.5 * np.tanh((latent_scores - cutpoints[levels + n]) / 2)
            for n in (0, 1)
        )
        likelihoods = np.maximum(p_at_least - p_above, 1e-12)
        grad_lower = p_at_least * (1 - p_at_least) / likelihoods
        grad_upper = -p_above * (1 - p_above) / likelihoods
        grad_cutpoints = np.bincount(
            levels, grad_lower, num_thresholds + 2
        ) + np.bincount(levels + 1, grad_upper, num_thresholds + 2)
        grad_increments = np.cumsum(grad_cutpoints[num_thresholds:0:-1])[
            ::-1
        ] * np.append(1, np.exp(params[1:num_thresholds]))
        grad_coefs = penalty * coefs - np.bincount(
            features, (grad_lower + grad_upper)[rows] * values, len(coefs)
        )
        return penalty * coefs @ coefs / 2 - np.log(likelihoods).sum(), np.append(
            grad_increments, grad_coefs
        )

    fitted_params = _minimize_lbfgs(
        loss_and_gradient, np.zeros(num_thresholds + len(active_features))
    )
    weights[active_features] = fitted_params[num_thresholds:]
    return OrdinalRegressionModel(
        tuple(grades.tolist()),
        tuple(compute_thresholds(fitted_params).tolist()),
        weights,
    )


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int = 100,
) -> np.ndarray:
    """Minimize `objective` using limited-memory BFGS with a backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    loss, gradient = objective(params)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff / (grad_diff @ grad_diff))
        else:
            direction = direction / max(np.linalg.norm(gradient), 1)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )

        for _ in range(30):
            next_loss, next_gradient = objective(params + direction)
            if next_loss <= loss + 1e-4 * gradient @ direction:
                break
            direction = direction / 2
        if not loss - next_loss > 1e-6 * loss:
            break
        if direction @ (next_gradient - gradient) > 0:
            history.append((direction, next_gradient - gradient))
        params = params + direction
        loss = next_loss
        gradient = next_gradient
    return params
