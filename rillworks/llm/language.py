"""Language identification in two steps: first the family, then the language within it.

Texts are vectors of hashed character n-grams. One linear support vector machine per family tells it
from the rest. Within the winning family every pair of languages has a machine of its own, which can
spend all its weights on what separates those two, and the language with the most wins is taken.
"""

from __future__ import annotations

import re
import unicodedata
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from rillworks.llm.arrays import sizes_to_offsets, sizes_to_run_ids, flag_run_starts
from rillworks.llm.documents import map_slices, select_texts
from rillworks.llm.learning import SPARSE_COLUMNS, SparseRows, bounded_sample
from rillworks.storage import materialize

UNDETERMINED = "und"
MAX_TRAINING_DOCUMENTS = 6000

# A lower score means that some machine was all but undecided.
MIN_SCORE = 0.1

# ISO 639-1 codes by family. Any other label is a family of its own.
FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "dravidian": "kn ml ta te",
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "indo-aryan": "bn gu hi mr ne pa si ur",
    "iranian": "fa ku ps tg",
    "malayo-polynesian": "id jv mg ms su tl",
    "romance": "ca es fr gl it la oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tk tr tt uz",
    "uralic": "et fi hu",
}

_FEATURE_BITS = 15
_MAX_NGRAM_LENGTH = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SLICE_ROWS = 256
_SVM_COST = 10.0


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has a column per family, and then one per pair of languages in ``pairs``."""

    languages: tuple[str, ...]
    families: tuple[str, ...]
    family_numbers: np.ndarray
    pairs: tuple[tuple[int, int], ...]
    weights: np.ndarray

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each row's language, and the narrowest margin on the way to it."""
        margins = features @ self.weights
        family_margins, pair_margins = np.hsplit(margins, [len(self.families)])
        wins = np.zeros((len(features), len(self.languages)))
        narrowest = family_margins[:, self.family_numbers]
        for (first, second), margin in zip(self.pairs, pair_margins.T):
            for language, lead in ((first, margin), (second, -margin)):
                wins[:, language] += lead > 0
                narrowest[:, language] = np.minimum(narrowest[:, language], lead)
        in_family = self.family_numbers == family_margins.argmax(axis=1)[:, None]
        best = np.where(in_family, wins + np.tanh(narrowest) / 2, -np.inf).argmax(
            axis=1
        )
        return best, narrowest[np.arange(len(best)), best]


def get_language_family(language: str) -> str:
    code = re.split("[-_]", language.lower())[0]
    return next(
        (name for name, codes in FAMILIES.items() if code in codes.split()), code
    )


def fit_language_model(
    labelled: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS
) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of at most ``max_documents`` rows, equally per language.

    Rows with a null ``lang`` or without a letter teach nothing.
    """
    texts = select_texts(labelled, col("lang").cast("string").alias("lang"))
    sample = bounded_sample(
        texts.filter(col("lang").isNotNull()), max_documents, "doc_id", "lang"
    )

    def describe(batch: pa.RecordBatch) -> dict:
        grams = _hash_character_ngrams(batch["text"])
        return {"doc_id": batch["doc_id"], "lang": batch["lang"], **grams.columns()}

    described = map_slices(
        sample, describe, f"doc_id long, lang string, {SPARSE_COLUMNS}"
    )
    examples = described.filter(size("indexes") > 0).toArrow().sort_by("doc_id")
    rows = SparseRows.from_columns(examples)
    languages, labels = np.unique(examples["lang"].to_numpy(), return_inverse=True)
    families, numbers = np.unique(
        [get_language_family(name) for name in languages], return_inverse=True
    )
    pairs = [
        (a, b)
        for a, b in combinations(range(len(languages)), 2)
        if numbers[a] == numbers[b]
    ]

    machines = [
        _fit_linear_svm(rows, numbers[labels] == family)
        for family in range(len(families))
    ]
    for first, second in pairs:
        both = np.flatnonzero((labels == first) | (labels == second))
        machines.append(_fit_linear_svm(rows.take(both), labels[both] == first))
    weights = np.array(machines, np.float32).reshape(-1, 2**_FEATURE_BITS).T
    return LanguageModel(
        tuple(languages), tuple(families.tolist()), numbers, tuple(pairs), weights
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """A row per input row: ``doc_id``, ``lang_pred``, ``score`` and ``family``.

    Only the text is judged, and all of it. The score rises from 0 to 1 with the narrowest margin
    among the decisions taken. A text that is null or has no letter is ``und`` with score 0, and so
    is every text if nothing was learned. Ties go to the first language in alphabetical order.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vars(model))

    def identify(batch: pa.RecordBatch) -> dict:
        model = LanguageModel(**shared.value)
        grams = _hash_character_ngrams(batch["text"])
        best = np.full(len(batch), -1)
        margins = np.zeros(len(batch))
        if model.languages:
            best, margins = model.predict(grams.dense(2**_FEATURE_BITS))
            best[grams.sizes == 0] = -1
        families = [model.families[number] for number in model.family_numbers]
        return {
            "doc_id": batch["doc_id"],
            "lang_pred": np.array([*model.languages, UNDETERMINED], object)[best],
            "score": np.tanh(2 * np.maximum(margins, 0), dtype=float).round(4),
            "family": np.array([*families, UNDETERMINED], object)[best],
        }

    schema = "doc_id long, lang_pred string, score double, family string"
    return map_slices(select_texts(documents), identify, schema, _SLICE_ROWS)


def filter_by_language(
    documents: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """The ``documents``, unchanged, that are in a learned language with at least ``min_score``."""
    rejected = identify_languages(documents, model).filter(
        (col("lang_pred") == UNDETERMINED) | (col("score") < min_score)
    )
    # Once stored, the rejected ids have a known size; if they are few, no text is shuffled.
    rejected = materialize(rejected.select("doc_id"), "rejected")
    return documents.filter(col("doc_id").isNotNull()).join(
        rejected, "doc_id", "left_anti"
    )


def _hash_character_ngrams(texts: pa.Array) -> SparseRows:
    """Hashed n-grams of lower-cased letters and the gaps between them; none without a letter."""
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    owners = sizes_to_run_ids(np.array([len(text) for text in padded])).astype(
        np.uint32
    )
    present = np.flatnonzero(np.bincount(codes))
    kinds = np.zeros(present[-1] + 1, np.uint8)
    kinds[present] = [ord(unicodedata.category(chr(code))[0]) for code in present]
    kinds = kinds[codes]
    letters = kinds == ord("L")
    in_word = letters | (kinds == ord("M"))
    has_letter = np.zeros(len(padded), bool)
    has_letter[owners[letters]] = True
    kept = (in_word | flag_run_starts(in_word, owners)) & has_letter[owners]
    codes = np.where(in_word, codes, np.uint32(ord(" ")))[kept]
    owners = owners[kept]

    cells = []
    hashes = np.zeros(len(codes) + 1, np.uint32)
    for extra in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] ^ codes[extra:]) * _HASH_MULTIPLIER
        keys = owners[extra:] << _FEATURE_BITS | hashes >> 32 - _FEATURE_BITS
        cells.append(keys[owners[extra:] == owners[: len(keys)]])
    keys, counts = np.unique(np.concatenate(cells), return_counts=True)
    sizes = np.bincount(keys >> _FEATURE_BITS, minlength=len(padded))
    return SparseRows(sizes, keys % 2**_FEATURE_BITS, counts).root_shares()


def _fit_linear_svm(
    rows: SparseRows, positive: np.ndarray, passes: int = 16
) -> np.ndarray:
    """A linear machine with squared hinge loss, by dual coordinate descent (Hsieh et al., 2008).

    Every fourth pass visits all rows, and the others only the support vectors.
    """
    weights = np.zeros(2**_FEATURE_BITS, np.float32)
    duals = np.zeros(len(rows))
    offsets = sizes_to_offsets(rows.sizes).tolist()
    ridge = 0.5 / _SVM_COST
    signs = np.where(positive, 1, -1).tolist()
    random = np.random.default_rng(0)
    for number in range(passes):
        for row in random.permutation(
            np.flatnonzero(duals) if number % 4 else len(rows)
        ).tolist():
            cells = slice(offsets[row], offsets[row + 1])
            indexes = rows.indexes[cells]
            values = rows.values[cells]
            dual = float(duals[row])
            slope = (
                signs[row] * float(weights.take(indexes) @ values) - 1 + ridge * dual
            )
            if change := max(-slope / (1 + ridge), -dual):
                duals[row] += change
                weights[indexes] += change * signs[row] * values
    return weights
