"""Extracting the main text of web pages with a recurrent block labeller.

Each leaf of a page becomes a vector of the names on its tag path, its hashed words and its shape.
A bidirectional LSTM reads the page's leaves in order, so that every one is judged in the light of
the whole page. See Leonhardt et al., "Boilerplate Removal using a Neural Sequence Labeling Model"
(2020). Extraction is one stage without a shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from rillworks.llm.arrays import sizes_to_offsets
from rillworks.llm.documents import map_slices, valid_text
from rillworks.llm.layouts import LabelledPage, generate_training_pages
from rillworks.llm.learning import Adam, bounded_sample, sigmoid
from rillworks.llm.leaves import (
    SHAPE_FEATURE_COUNT,
    Leaf,
    extract_leaves,
    extract_path_names,
)
from rillworks.llm.lstm import Parameters, LstmPass, init_parameters
from rillworks.llm.words import NOT_ALPHANUMERIC, Words

MAX_TRAINING_PAGES = 150
MAX_TRAINING_PAGE_BYTES = 2**18
SYNTHETIC_PAGES = 1200

_PATH_SLOTS = 512
_WORD_SLOTS = 64
_EMBEDDING = 32
_HIDDEN = 16
_EPOCHS, _BATCH_PAGES, _RATE = 8, 32, 0.02
_LEAVES_PER_CHUNK = 8192


@dataclass(frozen=True)
class BlockLabeller:
    """The slot of each path name that training saw, and the network's ``parameters``."""

    names: Mapping[str, int]
    parameters: Parameters

    def vectors(self, leaves: Sequence[Leaf]) -> np.ndarray:
        """A row per leaf: its path's names, its words' shares, its shape and a constant."""
        numbers: dict[frozenset[str], int] = {}
        path_numbers = [numbers.setdefault(leaf.path, len(numbers)) for leaf in leaves]
        paths = np.zeros((len(numbers), len(self.names)), np.float32)
        for path, number in numbers.items():
            paths[number, [self.names[name] for name in path if name in self.names]] = 1
        words = Words(
            pa.array([leaf.text for leaf in leaves]), NOT_ALPHANUMERIC, fold_case=True
        )
        cells = words.owners() * _WORD_SLOTS + (words.hashes() % _WORD_SLOTS).astype(
            np.int64
        )
        counts = np.bincount(cells, minlength=len(leaves) * _WORD_SLOTS).reshape(
            -1, _WORD_SLOTS
        )
        shares = counts / (words.counts[:, None] + 4)
        shapes = [(*leaf.shape, 1) for leaf in leaves]
        return np.hstack([paths[path_numbers], shares, shapes], dtype=np.float32)

    def main_texts(self, htmls: Sequence[str]) -> list[str]:
        pages = [extract_leaves(html, self.names) for html in htmls]
        leaves = list(chain(*pages))
        lengths = np.array([len(page) for page in pages])
        embedded = np.zeros((len(leaves), _EMBEDDING), np.float32)
        for start in range(0, len(leaves), _LEAVES_PER_CHUNK):
            chunk = slice(start, start + _LEAVES_PER_CHUNK)
            embedded[chunk] = np.tanh(
                self.vectors(leaves[chunk]) @ self.parameters["embedding"]
            )
        kept = (LstmPass(self.parameters, embedded, lengths).logits > 0).tolist()
        return [
            "\n".join(
                leaf.text for leaf in compress(page, kept[start : start + len(page)])
            )
            for page, start in zip(pages, sizes_to_offsets(lengths))
        ]


def fit_block_labeller(
    pages: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_page_bytes: int = MAX_TRAINING_PAGE_BYTES,
    staged_pages: int = SYNTHETIC_PAGES,
) -> BlockLabeller:
    """Learn from at most ``max_pages`` unlabelled ``pages`` of up to ``max_page_bytes`` each.

    ``layouts`` derives the labels, and composes ``staged_pages`` more from the sample's text.
    """
    small = _select_html(pages).filter(octet_length("text") <= max_page_bytes)
    sample = sorted(
        bounded_sample(small, max_pages, "page_id").select("page_id", "text").collect()
    )
    labelled = list(generate_training_pages([row.text for row in sample], staged_pages))
    names = _build_name_vocabulary(extract_path_names(html) for html, _ in labelled)
    return fit_on_labelled(
        [(extract_leaves(html, names), labels) for html, labels in labelled]
    )


def _build_name_vocabulary(names_by_page: Iterable[set[str]]) -> dict[str, int]:
    uses = Counter(chain.from_iterable(names_by_page))
    common = sorted(
        (name for name in uses if uses[name] >= 3), key=lambda name: (-uses[name], name)
    )
    return {name: slot for slot, name in enumerate(common[:_PATH_SLOTS])}


def fit_on_labelled(pages: Sequence[LabelledPage]) -> BlockLabeller:
    """Train on pages given as their leaves and whether each one is main text."""
    random = np.random.default_rng(0)
    names = _build_name_vocabulary(
        set().union(*(leaf.path for leaf in leaves)) for leaves, _ in pages
    )
    parameters = init_parameters(_EMBEDDING, _HIDDEN, random)
    width = len(names) + _WORD_SLOTS + SHAPE_FEATURE_COUNT + 1
    parameters["embedding"] = random.normal(0, 0.05, (width, _EMBEDDING))
    parameters = {
        name: values.astype(np.float32) for name, values in parameters.items()
    }
    labeller = BlockLabeller(names, parameters)

    pages = [page for page in pages if page[0]]
    vectors = [labeller.vectors(leaves) for leaves, _ in pages]
    lengths = np.array([len(rows) for rows in vectors])
    starts = range(0, len(pages), _BATCH_PAGES)
    optimiser = Adam(parameters, _RATE, _EPOCHS * len(starts))
    for _ in range(_EPOCHS):
        # A batch takes as many steps as its longest page, so pages of like length go together.
        order = np.argsort(lengths * random.lognormal(0, 0.5, len(pages)))
        for start in random.permutation(starts):
            batch = order[start : start + _BATCH_PAGES]
            inputs = np.concatenate([vectors[page] for page in batch])
            labels = np.concatenate([pages[page][1] for page in batch])
            embedded = np.tanh(inputs @ parameters["embedding"])
            reading = LstmPass(parameters, embedded, lengths[batch])
            gradients, by_input = reading.gradients(
                (sigmoid(reading.logits) - labels) / len(labels)
            )
            gradients["embedding"] = inputs.T @ (by_input * (1 - embedded**2))
            optimiser.step(gradients, embedding=1e-6)
    return labeller


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """A row per input row: ``page_id``, ``url`` and the main ``text`` of the whole ``html``.

    The text is the kept blocks in page order, one per line, with character references decoded and
    white space reduced to single spaces. A line break element ends a block. Null html, and a page
    without main text, give an empty text. A null ``url`` stays null.
    """

    def extract(batch: pa.RecordBatch) -> dict:
        texts = labeller.main_texts(batch["text"].to_pylist())
        return {"page_id": batch["page_id"], "url": batch["url"], "text": texts}

    return map_slices(
        _select_html(pages), extract, "page_id long, url string, text string"
    )


def _select_html(pages: DataFrame) -> DataFrame:
    return pages.filter(col("page_id").isNotNull()).select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        valid_text("html").alias("text"),
    )
