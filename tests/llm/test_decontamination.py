"""Tests comparing decontamination with a brute-force sliding-window reference."""

import random

import pytest
from pyspark.sql.functions import lit

from rillworks.llm.decontamination import (
    find_contamination,
    select_prefix_tokens,
    remove_contaminated_documents,
)
from tests.llm.corpus import (
    frame,
    make_edge_case_rows,
    split_normalized_words,
    generate_text,
    collect_sorted_rows,
    drop_null_ids,
)

ITEMS_SCHEMA = "item_id long, text string"


def shingles(words, width):
    return set(zip(*(words[offset:] for offset in range(width))))


def reference_contamination(rows, items, window_size, shingle_words, min_containment):
    windows = [
        (str(item_id), words[start : start + window_size])
        for item_id, text in drop_null_ids(items)
        if (words := split_normalized_words(text))
        for start in range(max(len(words) - window_size + 1, 1))
    ]
    for doc_id, text in drop_null_ids(rows):
        words, matched_positions, matched_item_ids = (
            split_normalized_words(text),
            set(),
            set(),
        )
        for item_id, window in windows:
            width = min(shingle_words, len(window))
            window_shingles = shingles(window, width)
            for start in range(max(len(words) - len(window) + 1, 1)):
                passage = words[start : start + len(window)]
                containment = len(window_shingles & shingles(passage, width)) / len(
                    window_shingles
                )
                if passage == window or 1 > min_containment <= containment:
                    matched_positions.update(range(start, start + len(passage)))
                    matched_item_ids.add(item_id)
        yield doc_id, len(words), sorted(matched_positions), sorted(matched_item_ids)


def test_finds_exact_window_matches_for_long_and_short_items(spark):
    quote = generate_text("quote", 14).split()
    items = [
        (2, " ".join(quote)),
        (10, " ".join(quote[3:])),
        (10, " ".join(quote[3:])),
        (3, "It's TWO"),
    ]
    items += [
        (4, "345"),
        (5, None),
        (6, "?!"),
        (None, "lines"),
        (7, "la " * 12),
        (8, "x y x y x y x y x y"),
    ]
    rows = [
        (1, f"Before, {'-'.join(quote).upper()}; after {' '.join(quote[:10])}"),
        (2, " ".join(quote[:9])),
        (3, " ".join([*quote[:7], "break", *quote[7:]])),
        (4, "la " * 15),
        (5, "y x y x y x y x y x"),
        *make_edge_case_rows(),
    ]
    actual = collect_sorted_rows(
        find_contamination(frame(spark, rows), frame(spark, items, ITEMS_SCHEMA))
    )
    assert actual == sorted(reference_contamination(rows, items, 10, 5, 1))
    assert {row[0]: row[3] for row in actual if row[3]} == {
        1: ["10", "2"],
        4: ["7"],
        9003: ["4"],
        9004: ["3"],
    }


@pytest.mark.parametrize("containment", [1, 0.75])
def test_small_vocabulary_matches_reference_with_broadcast_disabled(
    strained_spark, containment
):
    rng = random.Random(6)
    rows, items = (
        [
            (n, " ".join(rng.choices("abcd", k=rng.randint(3, max_words))))
            for n in range(count)
        ]
        for count, max_words in ((80, 40), (12, 9))
    )
    documents = frame(strained_spark, rows)
    benchmark = frame(strained_spark, items, ITEMS_SCHEMA)
    actual = collect_sorted_rows(
        find_contamination(documents, benchmark, 6, 2, containment)
    )
    assert actual == sorted(reference_contamination(rows, items, 6, 2, containment))


def test_prefix_filter_selects_only_rarest_shingles(spark):
    tokens = spark.createDataFrame(
        [("a",), ("b",), ("c",), ("d",)], "shingle string"
    ).withColumns(
        {name: lit(4) for name in ("item_id", "window", "width", "offset", "set_size")}
    )
    occurrences = spark.createDataFrame(
        [(shingle,) for shingle in "aaaabbbcdd"], "shingle string"
    )
    assert collect_sorted_rows(
        select_prefix_tokens(tokens, occurrences, 1).select("shingle")
    ) == [("c",)]
    assert collect_sorted_rows(
        select_prefix_tokens(tokens, occurrences, 0.75).select("shingle")
    ) == [("c",), ("d",)]


def test_removes_contaminated_documents_and_handles_empty_inputs(strained_spark):
    documents = frame(strained_spark, [(1, "a b"), (2, "c"), (3, None)])
    benchmark = frame(strained_spark, [(1, "B")], ITEMS_SCHEMA)
    assert (
        collect_sorted_rows(remove_contaminated_documents(documents, benchmark))
        == collect_sorted_rows(documents)[1:]
    )
    assert collect_sorted_rows(
        remove_contaminated_documents(documents, benchmark.limit(0))
    ) == collect_sorted_rows(documents)
    assert find_contamination(documents.limit(0), benchmark).collect() == []
