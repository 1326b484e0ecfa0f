"""Grade documents by ordinal regression with a cumulative logit link (McCullagh, 1980).

A single weight vector over hashed tokens gives each text a latent score, and ordered thresholds map
it to grades: P(grade > k) = sigmoid(score - threshold k). Every rating therefore contributes to all
grades, and the probability of reaching a grade never increases with the grade.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from rillworks.llm.arrays import sizes_to_run_ids, flag_run_starts
from rillworks.llm.documents import map_slices, select_texts
from rillworks.llm.learning import (
    SPARSE_COLUMNS,
    Adam,
    SparseRows,
    bounded_sample,
    sigmoid,
)
from rillworks.llm.words import NOT_ALPHANUMERIC, Words

MAX_TRAINING_DOCUMENTS = 10_000

# Words, stems and punctuation runs are hashed into separate feature index ranges.
_NUM_HASH_SLOTS = 2**20
_STEMS = _NUM_HASH_SLOTS
_MARKS = 2 * _NUM_HASH_SLOTS
_STUTTER = 3 * _NUM_HASH_SLOTS
_STEM_BYTES = (4, 6, 8)

# A stem occurring once per this many words has feature value 1, like a word. Values are capped at 2.
_STEM_SPAN = 50

_NOT_PUNCTUATION = bytes(
    code for code in range(256) if code <= 32 or code not in NOT_ALPHANUMERIC
)
_MIN_DOCUMENTS_PER_TOKEN = 3

# Pseudocount, in documents, that shrinks each token's log-count ratio towards zero.
_LOG_RATIO_SMOOTHING = 30
_STEPS = 400
_BATCH = 128
_RATE = 0.15
_LASSO = 0.003


@dataclass(frozen=True)
class QualityModel:
    """The ascending ``grades``, the ``thresholds`` between them, and the non-zero weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    slots: np.ndarray
    weights: np.ndarray

    def chances(self, features: SparseRows) -> np.ndarray:
        """Return the probability of each grade for each row."""
        weights = np.zeros(_STUTTER + 1, np.float32)
        weights[self.slots] = self.weights
        cumulative_probs = sigmoid(self.thresholds - features.dot(weights)[:, None])
        return np.diff(cumulative_probs, axis=1, prepend=0, append=1)


def fit_quality_model(
    documents: DataFrame,
    ratings: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
) -> QualityModel:
    """Train on at most ``max_documents`` ``ratings``, each a ``doc_id`` and a numeric ``grade``.

    Ratings with no grade or no matching document are skipped. If only one grade occurs, the model
    always predicts it; if there are no usable ratings, it always predicts grade 0.
    """
    valid_ratings = ratings.select(
        col("doc_id").cast("long"), col("grade").cast("double")
    ).dropna()
    sample = bounded_sample(valid_ratings, max_documents, "doc_id")

    def featurize(batch: pa.RecordBatch) -> dict:
        batch_features = _extract_features(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "grade": batch["grade"],
            **batch_features.columns(),
        }

    texts = select_texts(documents).join(broadcast(sample), "doc_id")
    examples = map_slices(
        texts, featurize, f"doc_id long, grade double, {SPARSE_COLUMNS}"
    ).toArrow()
    examples = examples.sort_by([("doc_id", "ascending"), ("grade", "ascending")])
    grades, labels = np.unique(examples["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return QualityModel(
            np.array([grades.sum()]), np.zeros(0), np.zeros(0, int), np.zeros(0)
        )
    features = SparseRows.from_columns(examples)
    slots, scales = _select_features(features, labels)
    thresholds, weights = _fit_cumulative_link(
        _scale_features(features, slots, scales), len(slots), labels
    )
    is_nonzero = weights != 0
    return QualityModel(
        grades, thresholds, slots[is_nonzero], (weights * scales)[is_nonzero]
    )


def grade_documents(
    documents: DataFrame,
    model: QualityModel,
    min_grade: float,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``expected_grade``, ``tail_probability`` and ``keep`` for each input row.

    ``tail_probability`` is P(grade >= ``min_grade``), and ``keep`` is true when it is at least
    ``min_probability``. A null or empty text has no tokens, so only the thresholds set its grade.
    """

    def grade_batch(batch: pa.RecordBatch) -> dict:
        probs = model.chances(_extract_features(batch["text"]))
        tail_probs = np.minimum(probs[:, model.grades >= min_grade].sum(axis=1), 1.0)
        return {
            "doc_id": batch["doc_id"],
            "expected_grade": probs @ model.grades,
            "tail_probability": tail_probs,
            "keep": tail_probs >= min_probability,
        }

    schema = "doc_id long, expected_grade double, tail_probability double, keep boolean"
    return map_slices(select_texts(documents), grade_batch, schema)


def _extract_features(texts: pa.Array) -> SparseRows:
    """Extract hashed features: word presence and rates of stems, punctuation runs and word repeats.

    One offensive word lowers the quality of a text of any length, whereas symbols and consecutive
    repeats matter only when frequent. Stems generalize to word forms not seen in training. Harmless
    words can share a stem by chance, so a single occurrence in a long text is weak evidence.
    """
    words = Words(texts, NOT_ALPHANUMERIC, fold_case=True)
    punctuation = Words(texts, _NOT_PUNCTUATION)
    doc_indexes = words.owners()
    slots = words.hashes() % _NUM_HASH_SLOTS
    repeat_doc_indexes = doc_indexes[~flag_run_starts(doc_indexes, slots)]
    feature_groups = [
        (doc_indexes, slots),
        (punctuation.owners(), _MARKS + punctuation.hashes() % _NUM_HASH_SLOTS),
        (repeat_doc_indexes, np.full(len(repeat_doc_indexes), _STUTTER, np.uint64)),
    ]
    for size in _STEM_BYTES:
        feature_groups.append(
            (
                doc_indexes[words.lengths >= size],
                _STEMS + words.stem_hashes(size) % _NUM_HASH_SLOTS,
            )
        )
    counts = SparseRows.counted(*map(np.concatenate, zip(*feature_groups)), len(texts))
    rates = (
        counts.values
        / (np.maximum(words.counts, punctuation.counts) + 4)[
            sizes_to_run_ids(counts.sizes)
        ]
    )
    scaled_rates = np.where(
        counts.indexes < _MARKS, np.minimum(_STEM_SPAN * rates, 2), 4 * rates
    )
    return SparseRows(
        counts.sizes, counts.indexes, np.where(counts.indexes < _STEMS, 1, scaled_rates)
    )


def _select_features(
    features: SparseRows, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash slots that meet the minimum document frequency, and their scale factors.

    The scale is the largest squared, smoothed log-count ratio over all thresholds. This scaling
    (after Wang and Manning, 2012) lets a rare word found only in low-quality texts get a non-zero
    weight despite the L1 penalty.
    """
    totals = features.transposed_dot(np.ones(len(features)), _STUTTER + 1)
    max_log_ratios = np.zeros(len(totals))
    for label in range(labels.max()):
        below = features.transposed_dot(labels <= label, len(totals))
        prior = (below.sum() + 1) / (totals.sum() + 2)
        above = totals - below
        ratio = (below / prior + _LOG_RATIO_SMOOTHING) / (
            above / (1 - prior) + _LOG_RATIO_SMOOTHING
        )
        max_log_ratios = np.maximum(max_log_ratios, np.abs(np.log(ratio)))
    slots = np.flatnonzero(np.bincount(features.indexes) >= _MIN_DOCUMENTS_PER_TOKEN)
    return slots, max_log_ratios[slots] ** 2


def _scale_features(
    features: SparseRows, slots: np.ndarray, scales: np.ndarray
) -> SparseRows:
    """Select the feature columns in ``slots`` and multiply each by its scale."""
    slot_to_column = np.full(_STUTTER + 1, -1)
    slot_to_column[slots] = np.arange(len(slots))
    is_selected = slot_to_column[features.indexes] >= 0
    indexes = slot_to_column[features.indexes[is_selected]]
    sizes = np.bincount(
        sizes_to_run_ids(features.sizes)[is_selected], minlength=len(features)
    )
    return SparseRows(sizes, indexes, features.values[is_selected] * scales[indexes])


def _fit_cumulative_link(
    features: SparseRows, feature_count: int, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit thresholds and weights by maximum likelihood with an L1 penalty.

    The thresholds are parameterized by the first threshold and the logarithms of the gaps between
    consecutive thresholds, which keeps them ordered.
    """
    cumulative_probs = np.cumsum(np.bincount(labels))[:-1] / len(labels)
    prior_logits = np.log(cumulative_probs / (1 - cumulative_probs))
    weights = np.zeros(feature_count)
    first = prior_logits[:1]
    log_gaps = np.log(np.diff(prior_logits))
    optimiser = Adam(
        {"weights": weights, "first": first, "log_gaps": log_gaps}, _RATE, _STEPS
    )
    rng = np.random.default_rng(0)

    def get_thresholds() -> np.ndarray:
        return np.cumsum(np.concatenate([first, np.exp(log_gaps)]))

    for _ in range(_STEPS):
        batch_indexes = rng.choice(
            len(features), min(_BATCH, len(features)), replace=False
        )
        batch = features.take(batch_indexes)
        grad_scores, grad_thresholds = compute_loss_gradients(
            batch.dot(weights), get_thresholds(), labels[batch_indexes]
        )
        grad_suffix_sums = np.cumsum(grad_thresholds[::-1])[::-1]
        gradients = {
            "weights": batch.transposed_dot(grad_scores, feature_count),
            "first": grad_suffix_sums[:1],
            "log_gaps": grad_suffix_sums[1:] * np.exp(log_gaps),
        }
        optimiser.step(gradients, weights=_LASSO / np.sqrt(len(features)))
    return get_thresholds(), weights


def compute_loss_gradients(
    scores: np.ndarray, thresholds: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean negative log-likelihood's gradients with respect to scores and thresholds."""
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower, upper = edges[labels], edges[labels + 1]
    prob_below = sigmoid(lower - scores)
    prob_above = sigmoid(scores - upper)
    gap_term = np.exp(lower - upper) / -np.expm1(lower - upper)
    grad_edges = np.bincount(labels, prob_below + gap_term, len(edges))
    grad_edges -= np.bincount(labels + 1, prob_above + gap_term, len(edges))
    return (prob_above - prob_below) / len(labels), grad_edges[1:-1] / len(labels)
