"""A multinomial mixture model over sets of hashed terms, fitted by expectation maximisation (EM).

Each document belongs to one component, which suits texts too short to have several topics (Nigam
et al., 2000). Feature hashing maps terms to a fixed number of ids, so no term is dropped and the
model size is independent of the vocabulary. In each pass, every task scores its own partition and
returns expected counts, which Spark sums. Every pass, including the first, uses all documents.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    arrow_udf,
    coalesce,
    lit,
    pmod,
    transform,
)

log = logging.getLogger(__name__)

NUM_TERM_IDS = 2**16
SMOOTHING = 0.1
MAX_PASSES = 50

# EM has converged when a pass improves the per-term log-likelihood by less than this.
TOLERANCE = 0.002

# Minimum passes for the initial fit, so that similarly initialised components can diverge.
_INITIAL_PASSES = 6

# Each task splits its counts into this many id ranges (stripes), which are summed in parallel.
_NUM_STRIPES = 64

# Maps encoded documents to their per-component responsibilities and total log-likelihood.
Scorer = Callable[[pa.Array], tuple[np.ndarray, float]]


def term_id(term: Column) -> Column:
    return 1 + pmod(F.hash(term), lit(NUM_TERM_IDS - 1))


def encode_term_ids(terms: Column) -> Column:
    """Encode a document as its term ids, prefixed with the reserved id 0 that counts documents."""
    return array_prepend(transform(coalesce(terms, array()), term_id), 0)


def fit_mixture_counts(documents: DataFrame, num_components: int) -> np.ndarray:
    """Fit the mixture to the ``ids`` column of ``documents``.

    Fits twice the requested components and then merges the closest, which avoids most local optima.
    Returns the expected counts, with one row per id and the largest component in the first column.
    """
    encoded = documents.select("ids")
    init_weights = (
        np.random.default_rng(0)
        .normal(0, 1, (2 * num_components, NUM_TERM_IDS))
        .astype(np.float32)
    )
    init_weights[:, 0] = 0
    counts, _ = _compute_expected_counts(
        encoded, _make_scorer(init_weights), len(init_weights)
    )
    counts = _merge_closest_components(
        _run_em(encoded, counts, _INITIAL_PASSES, 5 * TOLERANCE), num_components
    )
    counts = _run_em(encoded, counts, 1, TOLERANCE)
    return counts[:, np.argsort(-counts[0], kind="stable")]


def membership_probabilities(ids: Column, counts: np.ndarray) -> Column:
    """Return an array of component membership probabilities for each encoded document."""
    score = _make_scorer(_smoothed_log_weights(counts))

    @arrow_udf("array<double>")
    def probabilities(documents: pa.Array) -> pa.Array:
        responsibilities, _ = score(documents)
        offsets = np.arange(len(documents) + 1) * len(responsibilities)
        return pa.ListArray.from_arrays(offsets, pa.array(responsibilities.T.ravel()))

    return probabilities(ids)


def _smoothed_log_weights(counts: np.ndarray) -> np.ndarray:
    """Convert expected counts to smoothed log priors and term log probabilities.

    One occurrence of each term is redistributed across components. Otherwise a rare term would
    lock its document into the current component.
    """
    priors = counts[:1] + SMOOTHING
    discounts = np.minimum(counts[1:], 1)
    priors /= priors.sum()
    term_counts = (
        counts[1:]
        - discounts
        + priors * (discounts.sum(axis=1, keepdims=True) + SMOOTHING)
    )
    return np.log(
        np.vstack([priors, term_counts / term_counts.sum(axis=0)]), dtype=np.float32
    ).T.copy()


def _make_scorer(log_weights: np.ndarray) -> Scorer:
    def score(documents: pa.Array) -> tuple[np.ndarray, float]:
        ids = documents.flatten().to_numpy()
        lengths = documents.value_lengths().to_numpy()
        offsets = np.cumsum(lengths) - lengths
        log_joint = np.array(
            [np.add.reduceat(row.take(ids), offsets) for row in log_weights], float
        )
        max_log_joint = log_joint.max(axis=0)
        scaled_joint = np.exp(log_joint - max_log_joint)
        total = scaled_joint.sum(axis=0)
        return scaled_joint / total, float(np.sum(max_log_joint + np.log(total)))

    return score


def _compute_expected_counts(
    documents: DataFrame, score: Scorer, num_components: int
) -> tuple[np.ndarray, float]:
    """Run one E-step with ``score`` and return the expected counts and total log-likelihood."""
    schema = "stripe long, counts binary, fit double"

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        expected = np.zeros((num_components, NUM_TERM_IDS))
        log_likelihood = 0.0
        for batch in batches:
            responsibilities, batch_log_likelihood = score(batch["ids"])
            ids = batch["ids"].flatten().to_numpy()
            lengths = batch["ids"].value_lengths()
            for row, responsibility in zip(expected, responsibilities):
                row += np.bincount(
                    ids, np.repeat(responsibility, lengths), NUM_TERM_IDS
                )
            log_likelihood += batch_log_likelihood
        stripes = [
            part.tobytes()
            for part in np.split(expected.T.astype(np.float32), _NUM_STRIPES)
        ]
        yield pa.record_batch(
            {
                "stripe": range(_NUM_STRIPES),
                "counts": stripes,
                "fit": [log_likelihood] * _NUM_STRIPES,
            }
        )

    def merge_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(num_components * NUM_TERM_IDS // _NUM_STRIPES)
        log_likelihood = 0.0
        for batch in batches:
            for part in batch.to_pylist():
                total += np.frombuffer(part["counts"], np.float32)
                log_likelihood += part["fit"]
        yield pa.record_batch(
            {
                "stripe": [part["stripe"]],
                "counts": [total.tobytes()],
                "fit": [log_likelihood],
            }
        )

    partial_counts = documents.mapInArrow(compute_partial_counts, schema)
    stripes = (
        partial_counts.groupBy("stripe")
        .applyInArrow(merge_partial_counts, schema)
        .toArrow()
        .sort_by("stripe")
    )
    if not len(stripes):
        return np.zeros((NUM_TERM_IDS, num_components)), 0.0
    counts = np.frombuffer(b"".join(stripes["counts"].to_pylist())).reshape(
        NUM_TERM_IDS, num_components
    )
    return counts, stripes["fit"][0].as_py()


def _run_em(
    documents: DataFrame, counts: np.ndarray, min_passes: int, tolerance: float
) -> np.ndarray:
    prev_mean_log_likelihood = -np.inf
    for passes in range(1, MAX_PASSES + 1):
        counts, log_likelihood = _compute_expected_counts(
            documents, _make_scorer(_smoothed_log_weights(counts)), counts.shape[1]
        )
        mean_log_likelihood = log_likelihood / max(counts[1:].sum(), 1)
        if (
            passes >= min_passes
            and mean_log_likelihood - prev_mean_log_likelihood < tolerance
        ):
            return counts
        prev_mean_log_likelihood = mean_log_likelihood
    log.warning(
        "The mixture has not settled in %d passes; its last state is used.", MAX_PASSES
    )
    return counts


def _merge_closest_components(counts: np.ndarray, num_components: int) -> np.ndarray:
    """Greedily merge the pair that loses the least likelihood until ``num_components`` remain."""
    cache: dict[tuple[int, ...], float] = {}
    component_counts = counts[1:][counts[1:].any(axis=1)].T.copy()

    def log_likelihood(group: tuple[int, ...]) -> float:
        if group not in cache:
            term_counts = component_counts[list(group)].sum(axis=0) + 1e-30
            cache[group] = float(term_counts @ np.log(term_counts / term_counts.sum()))
        return cache[group]

    groups = [(i,) for i in range(counts.shape[1])]
    while len(groups) > num_components:
        left, right = min(
            combinations(groups, 2),
            key=lambda pair: sum(map(log_likelihood, pair))
            - log_likelihood(pair[0] + pair[1]),
        )
        groups = [group for group in groups if group not in (left, right)] + [
            left + right
        ]
    return np.column_stack([counts[:, group].sum(axis=1) for group in groups])
