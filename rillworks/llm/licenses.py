"""Detect licence notices with a paragraph classifier that uses only built-in Spark functions.

A multinomial logistic regression over word unigrams and bigrams assigns each paragraph a licence
family or the unknown class. Its weights are sparse and non-negative, so an n-gram can only be
evidence for a family, and the whole model fits in the query as a literal. The unknown class is
calibrated on held-out paragraphs. A prediction is confirmed if the paragraph is also similar to one
of its family's templates. The scan is one stage without Python UDFs, and only matches are shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    element_at,
    exists,
    exp,
    explode,
    from_json,
    greatest,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from rillworks.functions.evaluation import evaluate_once
from rillworks.llm.documents import select_texts
from rillworks.llm.learning import Adam, bounded_sample
from rillworks.llm.license_texts import (
    FAMILIES,
    UNKNOWN,
    VARIANTS,
    generate_labelled_paragraphs,
    templates,
)

MAX_BACKGROUND_PARAGRAPHS = 2000
MIN_SIMILARITY = 0.5

CLASSES = (UNKNOWN, *FAMILIES)

# A line break ends a paragraph, unless it wraps a line of 40 characters or more in mid-sentence.
_PARAGRAPH_END = r"\n(?<![^\n]{39}[^.!?\s] ?\r?\n)"

# A paragraph may quote only part of a long template, alone or within other text. The quote length
# is estimated as the paragraph's bigram count, clamped to these bounds.
_SHORTEST_QUOTE, _LONGEST_QUOTE = 10, 20
_STEPS = 700
_BATCH = 256
_RATE = 0.2
_LASSO = 2e-4


@dataclass(frozen=True)
class LicenseModel:
    """Calibrated ``biases`` and n-gram ``weights`` in ``CLASSES`` order, plus template bigrams."""

    biases: Sequence[float]
    weights: Mapping[str, Sequence[float]]
    templates: Mapping[str, Sequence[Sequence[str]]]


def fit_license_model(
    documents_df: DataFrame, max_paragraphs: int = MAX_BACKGROUND_PARAGRAPHS
) -> LicenseModel:
    """Train the classifier on licence templates and negative examples from ``documents_df``.

    At most ``max_paragraphs`` paragraphs that match no template are sampled for the unknown class.
    """
    spark = documents_df.sparkSession
    bigrams_by_family = {family: [] for family in FAMILIES}
    labelled_templates = [
        (family, text) for family in FAMILIES for text in templates(FAMILIES[family])
    ]
    for row in _featurize_paragraphs(spark, labelled_templates):
        bigrams_by_family[row.family].append(
            [ngram for ngram in row.grams if " " in ngram]
        )
    examples = _featurize_paragraphs(spark, list(generate_labelled_paragraphs()))
    vocabulary = sorted(
        {ngram for row in examples if row.family != UNKNOWN for ngram in row.grams}
    )
    template_bigrams = [
        template
        for family_templates in bigrams_by_family.values()
        for template in family_templates
    ]
    examples += _sample_background_paragraphs(
        documents_df, max_paragraphs, vocabulary, template_bigrams
    )

    ngram_to_index = {ngram: index for index, ngram in enumerate(vocabulary)}
    features = np.zeros((len(examples), len(vocabulary)), np.float32)
    for index, row in enumerate(examples):
        features[
            index,
            [ngram_to_index[ngram] for ngram in row.grams if ngram in ngram_to_index],
        ] = 1
    labels = np.array([CLASSES.index(row.family) for row in examples])

    # Hold out some unknown licences entirely, because inference will also encounter unseen ones.
    row_indexes = np.arange(len(labels))
    holdout_mask = (row_indexes % 4 == 0) | (labels == 0) & (
        row_indexes // VARIANTS % 3 == 0
    )
    weights, biases = _fit_regression(features[~holdout_mask], labels[~holdout_mask])
    weights, biases = _calibrate(
        weights, biases, features[holdout_mask], labels[holdout_mask]
    )
    nonzero_weights = {
        ngram: row.round(4).tolist()
        for ngram, row in zip(vocabulary, weights)
        if row.any()
    }
    return LicenseModel(biases.round(4).tolist(), nonzero_weights, bigrams_by_family)


def find_license_paragraphs(
    documents_df: DataFrame, model: LicenseModel, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return one row per paragraph assigned to a licence family, keeping wrapped lines together.

    The columns are ``doc_id``, ``paragraph`` (zero-based), ``family``, its ``probability``, the
    ``similarity`` to the family's nearest template, and ``confirmed``, which is true when that
    similarity is at least ``min_similarity``.
    """
    weights = _literal(model.weights, "map<string, array<double>>")
    bigrams_by_family = _literal(model.templates, "map<string, array<array<string>>>")

    # Pre-filter by keyword: without a weighted n-gram, the biases always predict unknown.
    keywords = sorted({max(ngram.split(), key=len) for ngram in model.weights})
    paragraphs_df = _split_paragraphs(select_texts(documents_df)).filter(
        exists("words", lambda w: w.isin(keywords))
    )
    logits = aggregate(
        F.filter(
            _extract_ngrams(col("words")), lambda ngram: ngram.isin(list(model.weights))
        ),
        _literal(model.biases, "array<double>"),
        lambda acc, ngram: zip_with(
            acc, weights[ngram], lambda left, right: left + right
        ),
    )
    max_logit = array_max("logits")
    family = element_at(
        lit(list(CLASSES)), array_position("logits", max_logit).cast("int")
    )
    probability = 1 / aggregate(
        "logits", lit(0.0), lambda acc, x: acc + exp(x - max_logit)
    )
    return (
        paragraphs_df.withColumn("logits", evaluate_once(logits))
        .withColumn("family", family)
        .filter(col("family") != UNKNOWN)
        .withColumn(
            "similarity",
            evaluate_once(
                _template_similarity(col("words"), bigrams_by_family[col("family")])
            ),
        )
        .select(
            "doc_id",
            "paragraph",
            "family",
            probability.alias("probability"),
            "similarity",
        )
        .withColumn("confirmed", col("similarity") >= min_similarity)
    )


def scan_licenses(
    documents_df: DataFrame, model: LicenseModel, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Detect the licences in each document, returning one row per input row.

    The columns are ``doc_id``, ``license``, ``probability``, ``similarity`` and ``licenses``.
    ``licenses`` lists all confirmed families, and the others describe the most probable match; ties
    are broken by highest similarity, then earliest paragraph. Without a match, as for null or empty
    text, the licence is ``unknown`` and both scores are null. Duplicate rows get the same result.
    """
    ranking_key = struct("probability", "similarity", -col("paragraph"), "family")
    matches_df = (
        find_license_paragraphs(documents_df, model, min_similarity)
        .filter("confirmed")
        .groupBy("doc_id")
        .agg(F.max(ranking_key).alias("best"), collect_set("family").alias("licenses"))
    )
    return (
        select_texts(documents_df)
        .select("doc_id")
        .join(matches_df, "doc_id", "left")
        .select(
            "doc_id",
            coalesce("best.family", lit(UNKNOWN)).alias("license"),
            "best.probability",
            "best.similarity",
            sort_array(coalesce("licenses", array())).alias("licenses"),
        )
    )


def _literal(value: object, schema: str) -> Column:
    """Build a nested literal from one JSON string, which Spark constant-folds during planning."""
    return from_json(lit(json.dumps(value)), schema)


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)


def _extract_bigrams(words: Column) -> Column:
    bigram_count = greatest(size(words) - 1, lit(0))
    bigrams = zip_with(
        F.slice(words, 1, bigram_count),
        F.slice(words, 2, bigram_count),
        lambda a, b: concat_ws(" ", a, b),
    )
    return array_distinct(bigrams)


def _extract_ngrams(words: Column) -> Column:
    return concat(array_distinct(words), _extract_bigrams(words))


def _template_similarity(words: Column, template_bigrams: Column) -> Column:
    """Return the highest bigram overlap with any template, capped at 1.

    Overlap is divided by the template length or the estimated quote length, whichever is smaller.
    """

    def compute_max_overlap(bigrams: Column) -> Column:
        quote_length = least(
            greatest(size(bigrams), lit(_SHORTEST_QUOTE)), lit(_LONGEST_QUOTE)
        )
        overlap_ratios = transform(
            template_bigrams,
            lambda template: size(array_intersect(bigrams, template))
            / least(size(template), quote_length),
        )
        return least(array_max(overlap_ratios), lit(1.0))

    return transform(array(_extract_bigrams(words)), compute_max_overlap)[0]


def _split_paragraphs(texts_df: DataFrame) -> DataFrame:
    paragraphs = posexplode(split("text", _PARAGRAPH_END)).alias("paragraph", "text")
    words = evaluate_once(_tokenize(col("text"))).alias("words")
    return texts_df.select("doc_id", paragraphs).select("doc_id", "paragraph", words)


def _featurize_paragraphs(
    spark: SparkSession, paragraphs: Sequence[tuple[str, str]]
) -> list[Row]:
    """Return each labelled text's ``family`` and ``grams``, using the inference expressions."""
    pairs_df = spark.range(1).select(
        explode(_literal(paragraphs, "array<array<string>>")).alias("p")
    )
    tokenized_df = pairs_df.select(
        col("p")[0].alias("family"), _tokenize(col("p")[1]).alias("words")
    )
    return tokenized_df.select(
        "family", _extract_ngrams(col("words")).alias("grams")
    ).collect()


def _sample_background_paragraphs(
    documents_df: DataFrame,
    max_paragraphs: int,
    vocabulary: list[str],
    template_bigrams: list[list[str]],
) -> list[Row]:
    """Sample non-licence paragraphs as examples of the unknown class, about ten per document."""
    sample_df = bounded_sample(
        select_texts(documents_df), max_paragraphs // 10 + 1, "doc_id"
    )
    paragraphs_df = (
        _split_paragraphs(sample_df)
        .orderBy(xxhash64("doc_id", "paragraph"))
        .limit(max_paragraphs)
    )
    similarity = _template_similarity(
        col("words"), _literal(template_bigrams, "array<array<string>>")
    )
    ngrams = array_intersect(
        _literal(vocabulary, "array<string>"), _extract_ngrams(col("words"))
    )
    background_df = paragraphs_df.filter(similarity < MIN_SIMILARITY)
    return background_df.select(
        lit(UNKNOWN).alias("family"), ngrams.alias("grams")
    ).collect()


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _fit_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit non-negative, L1-regularised logistic regression with unknown as the reference class.

    On average, half of each batch is unknown and the rest is balanced across families, regardless
    of how many templates they have.
    """
    sample_weights = (
        np.where(labels == 0, len(FAMILIES), 1) / np.bincount(labels)[labels]
    )
    weights = np.zeros((features.shape[1], len(CLASSES)), np.float32)
    biases = np.zeros(len(CLASSES), np.float32)
    biases[1:] = -6
    optimiser = Adam({"weights": weights, "biases": biases}, _RATE, _STEPS)
    rng = np.random.default_rng(0)
    for _ in range(_STEPS):
        batch_indexes = rng.choice(
            len(labels), _BATCH, p=sample_weights / sample_weights.sum()
        )
        errors = _softmax(features[batch_indexes] @ weights + biases)
        errors[np.arange(_BATCH), labels[batch_indexes]] -= 1
        errors[:, 0] = 0
        gradients = {
            "weights": features[batch_indexes].T @ errors / _BATCH,
            "biases": errors.mean(axis=0),
        }
        optimiser.step(gradients, weights=_LASSO)
        np.maximum(weights, 0, out=weights)
    return weights.astype(float), biases.astype(float)


def _calibrate(
    weights: np.ndarray, biases: np.ndarray, features: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Calibrate the model by grid-searching temperature and unknown-class bias on held-out rows.

    Label smoothing allows for one unseen error per class (Platt, 1999), so that a perfectly
    classified holdout set does not make the model overconfident.
    """
    smoothing = 1 / (np.bincount(labels)[labels, None] + 2)
    targets = (1 - smoothing) * np.eye(len(CLASSES))[labels] + smoothing / len(CLASSES)
    scores = features @ weights
    unknown_one_hot = np.eye(len(CLASSES))[0]

    def compute_cross_entropy(params: tuple[float, float]) -> float:
        temperature, bias_shift = params
        probabilities = _softmax(
            (scores + biases + bias_shift * unknown_one_hot) / temperature
        )
        return -(targets * np.log(probabilities + 1e-12)).sum()

    bias_shifts = [
        bias_shift
        for bias_shift in np.linspace(-3, 3, 13)
        if bias_shift > biases[1:].max()
    ]
    temperature, bias_shift = min(
        product(np.geomspace(0.5, 4, 13), bias_shifts), key=compute_cross_entropy
    )
    return weights / temperature, (biases + bias_shift * unknown_one_hot) / temperature
