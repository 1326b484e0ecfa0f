"""Tests that the encoder's batching and caching reduce tokenizer calls without changing token IDs."""

import json
from itertools import product
from unittest.mock import Mock

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from rillworks.llm import tokens
from rillworks.llm.tokens import Encoder, splits_at_words, load_tokenizer_definition
from tests.llm.corpus import generate_text


def assert_matches_tokenizer(encoder, definition, texts):
    tokenizer = Tokenizer.from_str(definition)
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    actual = [token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def make_counting_encoder(definition):
    """Return an encoder and a function that counts its tokenizer and model calls."""
    encoder = Encoder(definition, by_words=True)
    encoder._tokenizer, encoder._model = Mock(wraps=encoder._tokenizer), Mock(
        wraps=encoder._model
    )
    return encoder, lambda: len(encoder._tokenizer.mock_calls) + len(
        encoder._model.mock_calls
    )


def test_tokenizes_uncached_words_in_batches():
    definition = load_tokenizer_definition()
    encoder, get_call_count = make_counting_encoder(definition)
    assert_matches_tokenizer(
        encoder, definition, [generate_text(1, 1000), generate_text(2, 1000, "fr")]
    )
    assert get_call_count() < 100


def test_reuses_cached_words_next_to_punctuation_or_digits():
    definition = load_tokenizer_definition()
    words = generate_text(1, 300).split()
    encoder, get_call_count = make_counting_encoder(definition)
    encoder.encode(pa.array([*words, "(", ")!", "7"]))
    calls_before = get_call_count()
    assert_matches_tokenizer(
        encoder, definition, [f"({word})!7{word}7" for word in words]
    )
    assert get_call_count() == calls_before


def test_chunking_never_splits_tokens_for_mixed_character_classes():
    definition = load_tokenizer_definition()
    texts = ["".join(chars) for chars in product("s1'(. \né×²Жÿ日", repeat=4)]
    assert_matches_tokenizer(Encoder(definition, by_words=True), definition, texts)


def test_tokenizes_new_words_when_cache_is_full(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_CHUNKS", 50)
    definition = load_tokenizer_definition()
    encoder = Encoder(definition, by_words=True)
    for count in (30, 200, 400):
        assert_matches_tokenizer(
            encoder, definition, [generate_text(1, count), "ab" * 100]
        )
    assert len(encoder._known_chunks) == 50


@pytest.mark.parametrize(
    "changes",
    [
        {},
        {"merges": [["b", "ÿ"], ["a", "b"]]},
        {"vocab": {"a": 0, "b": 1, "Ġ": 2}},
        {"ignore_merges": True},
        {"end_of_word_suffix": "</w>"},
        {"continuing_subword_prefix": "##"},
        {"type": "WordLevel", "unk_token": "Ġ"},
    ],
)
def test_tokenizes_adjacent_words_independently_across_model_configs(changes):
    subwords = [
        "a",
        "b",
        "Ġ",
        "ÿ",
        "ab",
        "b</w>",
        "##b",
        *map("".join, changes.get("merges", [])),
    ]
    vocabulary = {
        subword: token_id for token_id, subword in enumerate(dict.fromkeys(subwords))
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, []))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    config = json.loads(tokenizer.to_str())
    definition = json.dumps(config | {"model": config["model"] | changes})
    assert splits_at_words(definition)
    assert_matches_tokenizer(
        Encoder(definition, by_words=True), definition, ["ab", "ba ab b", "c", "bcab"]
    )
