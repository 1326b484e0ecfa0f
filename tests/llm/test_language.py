"""Tests for language identification accuracy on held-out texts."""

import zlib

import pytest

from rillworks.llm.language import (
    get_language_family,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from rillworks.llm.queries import detect_document_languages, read_table
from tests.llm.corpus import (
    SYLLABLES,
    frame,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    drop_null_ids,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"
LANGUAGES = sorted(SYLLABLES)


def make_labelled_rows(doc_ids, num_words):
    return [
        (n, generate_text(n, num_words, LANGUAGES[n % 5]), LANGUAGES[n % 5])
        for n in doc_ids
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(900, None, "en"), (901, "123", "xx"), (902, "no label", None)]
    return fit_language_model(
        frame(
            spark, make_labelled_rows(range(300), 20) + invalid_rows, LABELLED_SCHEMA
        ),
        max_documents=180,
    )


def test_pairs_only_languages_in_same_family(model):
    assert model.families == ("germanic", "romance")
    pairs = {
        (model.languages[first], model.languages[second])
        for first, second in model.pairs
    }
    assert pairs == {("de", "en"), ("de", "nl"), ("en", "nl"), ("es", "fr")}
    assert (get_language_family("pt-BR"), get_language_family("eu")) == (
        "romance",
        "eu",
    )


def test_classifies_unseen_documents_using_full_text(spark, model):
    rows = [
        *make_labelled_rows(range(1000, 1100), 8),
        (1, f"{generate_text(1, 500, 'fr')} {generate_text(1, 5000, 'nl')}", "nl"),
    ]
    actual = collect_sorted_rows(
        identify_languages(frame(spark, [row[:2] for row in rows]), model)
    )
    assert [row[1] for row in actual] == [row[2] for row in sorted(rows)]


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    documents = frame(spark, make_edge_case_rows())
    actual = collect_sorted_rows(identify_languages(documents, model))
    assert len(actual) == len(drop_null_ids(make_edge_case_rows())) and all(
        0 <= row[2] <= 1 for row in actual
    )
    assert [row[0] for row in actual if row[1:3] == ("und", 0)] == [
        -5,
        9001,
        9002,
        9003,
    ]
    retained_ids = {
        row.doc_id for row in filter_by_language(documents, model).collect()
    }
    assert {9006, 2**62} <= retained_ids and not retained_ids & {
        None,
        -5,
        9001,
        9002,
        9003,
    }


def test_model_fitted_on_empty_input_predicts_undetermined(spark):
    empty_model = fit_language_model(frame(spark, [], LABELLED_SCHEMA))
    assert collect_sorted_rows(
        identify_languages(frame(spark, [(1, "words")]), empty_model)
    ) == [(1, "und", 0, "und")]
    assert identify_languages(frame(spark, []), empty_model).collect() == []


def test_held_out_accuracy_on_recorded_documents(spark, recorded_dir):
    labels = dict(
        read_table(spark, recorded_dir, "documents").select("doc_id", "lang").collect()
    )
    actual = detect_document_languages(spark, recorded_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in actual
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in actual if row.held_out]
    assert len(actual) == len(labels) and sum(is_correct) > 0.98 * len(is_correct)
