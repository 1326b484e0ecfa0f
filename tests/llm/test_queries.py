"""Tests for the exact corpus queries against reference SQL and the pipeline on synthetic cases."""

from collections import defaultdict

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from rillworks.llm import queries, sql
from rillworks.llm.tokens import load_tokenizer_definition
from tests.llm.corpus import (
    frame,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.nearest_embeddings, sql.NEAREST_EMBEDDINGS_SQL),
        (queries.repeated_passages, sql.REPEATED_PASSAGES_SQL),
        (queries.benchmark_leaks, sql.BENCHMARK_LEAKS_SQL),
    ],
    ids=["nearest_embeddings", "repeated_passages", "benchmark_leaks"],
)
def test_query_matches_reference_sql(spark, recorded_dir, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "benchmark"):
            connection.read_parquet(f"{recorded_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(statement)
        actual_df = query(spark, recorded_dir)
        assert actual_df.columns == expected.columns
        assert collect_sorted_rows(actual_df) == sorted(expected.fetchall())


def stored(spark, data_dir, rows, benchmark_text):
    frame(spark, rows, DOCUMENTS_SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    frame(spark, [(1, benchmark_text)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    passage = generate_text("passage", 60)
    benchmark_text = generate_text("quote", 15)
    clean_texts = {n: generate_text(n, 600, "fr" if n % 2 else "en") for n in range(20)}
    injected_rows = [
        (20, clean_texts[0]),
        (21, f"{clean_texts[2].upper()} more"),
        (22, f"{generate_text(22, 200)}\n{passage}"),
        (23, f"{passage}\n{generate_text(23, 200)}"),
        (24, f"{generate_text(24, 200)} {benchmark_text}"),
    ]
    edge_case_rows = [
        row for row in make_edge_case_rows() if row[0] not in (9004, 9005)
    ]
    rows = [
        (n, text, "fr" if n % 2 else "en", "web", len(text))
        for n, text in clean_texts.items()
    ]
    rows += [(n, text, None, None, None) for n, text in injected_rows + edge_case_rows]

    token_ids = defaultdict(list)
    for piece in sorted(
        corpus_pipeline.run(
            spark, stored(spark, tmp_path, rows, benchmark_text)
        ).collect()
    ):
        token_ids[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_str(load_tokenizer_definition())
    assert {
        n: tokenizer.decode(doc_tokens[:-1]) for n, doc_tokens in token_ids.items()
    } == {
        **clean_texts,
        22: f"{generate_text(22, 200)}\n",
        23: generate_text(23, 200),
        **{n: text for n, text in edge_case_rows if n in (9006, 2**62)},
    }


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, stored(spark, tmp_path, [], "quote")).collect() == []
    )
