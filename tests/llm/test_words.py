"""Tests for word splitting, hashing and encoding, using regexes and the tokenizer as references."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rillworks.llm.tokens import Encoder, splits_at_words, load_tokenizer_definition
from rillworks.llm.words import NOT_ALPHANUMERIC, Words
from tests.llm.corpus import split_normalized_words, split_on_whitespace

TEXTS = st.lists(
    st.text("aAsZ'd1 \n\t.,_éí×÷Ж  \x85\x1c\x00日", max_size=60), max_size=6
)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, max_examples=200)


@pytest.fixture(scope="module")
def tokenizers():
    definition = load_tokenizer_definition()
    assert splits_at_words(definition)
    return Encoder(definition, by_words=True), Tokenizer.from_str(definition)


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_word_splitting_matches_reference_regexes(texts):
    array = pa.array(texts, pa.string())
    for words, split in (
        (Words(array), split_on_whitespace),
        (Words(array, NOT_ALPHANUMERIC, True), split_normalized_words),
    ):
        assert words.counts.tolist() == [len(split(text)) for text in texts]
        actual = [word.decode() for word in words.phrases(words.windows(1), 1)]
        assert actual == [word for text in texts for word in split(text)]


def test_hashes_distinguish_words_that_differ_by_one_byte():
    distinct_words = [
        "x" * length + suffix for length in range(70) for suffix in ("a", "b", "\x00")
    ]
    first, second = np.split(
        Words(pa.array([" ".join(distinct_words), "\n".join(distinct_words)])).hashes(),
        2,
    )
    assert len(set(first)) == len(distinct_words) and (first == second).all()


def test_words_with_same_prefix_share_stem_hash():
    words = Words(pa.array(["Walking wall we", "", "walk"]), fold_case=True)
    walking, wall, walk = words.stem_hashes(4)
    assert walking == walk != wall
    assert len(words.stem_hashes(8)) == 0


@HYPOTHESIS_SETTINGS
@given(texts=TEXTS)
def test_per_word_encoding_matches_full_text_encoding(tokenizers, texts):
    encoder, tokenizer = tokenizers
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    actual = [token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
