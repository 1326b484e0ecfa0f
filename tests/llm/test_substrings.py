"""Tests for substring deduplication against a brute-force count of every word window."""

from collections import Counter

import numpy as np
import pytest

from rillworks.llm.substrings import (
    remove_repeated_spans,
    estimate_repeats,
    deduplicate_substrings,
)
from tests.llm.corpus import (
    frame,
    make_edge_case_rows,
    generate_text,
    split_on_whitespace,
    drop_null_ids,
)


def reference_substring_dedup(rows, width):
    texts = [
        (doc_id, split_on_whitespace(text)) for doc_id, text in drop_null_ids(rows)
    ]
    windows = [
        list(zip(*(words[offset:] for offset in range(width)))) for _, words in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, words), doc_windows in zip(texts, windows):
        starts = [
            start for start, window in enumerate(doc_windows) if counts[window] > 1
        ]
        removed_positions = {
            position for start in starts for position in range(start, start + width)
        }
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), sorted(
            removed_positions
        ), remaining_words


@pytest.mark.parametrize(("width", "block_bytes"), [(35, 100_000), (2, 10**9)])
def test_removes_exactly_the_repeated_windows(spark, width, block_bytes):
    common = generate_text("common", 35)
    too_short = generate_text("short", 34)
    repeated = generate_text("echo", 40)
    rows = [
        (
            n,
            f"{generate_text(n, 40)}\n{common if n % 3 else too_short}\t{generate_text(-n, n)}",
        )
        for n in range(1, 60)
    ]
    rows += [
        (100, f"{repeated} and {repeated}"),
        (101, "la " * 36),
        (102, "lo " * 35),
        (103, common.upper()),
    ]
    rows += make_edge_case_rows()
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            [
                position
                for start, length in row.removed
                for position in range(start, start + length)
            ],
            split_on_whitespace(row.text),
        )
        for row in remove_repeated_spans(
            frame(spark, rows), width, block_bytes
        ).collect()
    ]
    assert sorted(actual) == sorted(reference_substring_dedup(rows, width))


def test_sketch_has_no_false_negatives_and_few_false_positives():
    hashes = (
        np.random.default_rng(1).choice(2**32, 50_000, replace=False).astype(np.uint32)
    )
    hashes = np.concatenate([hashes, hashes[:1000]])
    counts = np.ones(51_000, np.uint8)
    counts[1000:2000] = 2
    (is_candidate,) = estimate_repeats(hashes, counts)
    assert is_candidate[:2000].all() and is_candidate[50_000:].all()
    assert 0 < is_candidate[2000:50_000].mean() < 0.02


def test_deduplication_preserves_schema_and_whitespace_and_shuffles_text_once(spark):
    passage = generate_text("passage", 40)
    rows = [
        (1, f"Top\n\n{passage}\nEnd  here", 0),
        (2, passage, 0),
        (3, " a\t b ", 77),
        (4, None, None),
    ]
    documents_df = frame(spark, rows, "doc_id long, text string, n_chars int")
    deduplicated_df = deduplicate_substrings(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    actual = sorted(row[:4] for row in deduplicated_df.collect())
    assert actual == [
        (1, "Top\n\nEnd  here", 14, "extra"),
        (3, " a\t b ", 77, "extra"),
        (4, None, None, "extra"),
    ]
    assert (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ReusedExchange")
        == 2
    )


def test_handles_empty_input_and_invalid_utf8(spark):
    assert remove_repeated_spans(frame(spark, [])).collect() == []
    # The invalid UTF-8 byte is synthetic test data.
    corrupted_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF2062' AS STRING) AS text")
    assert remove_repeated_spans(corrupted_df).first()[:3] == (1, "a� b", 2)
