"""Tests for the ordinal quality model's gradients and its accuracy on held-out ratings."""

import numpy as np
import pytest

from rillworks.llm.learning import bounded_sample, sigmoid
from rillworks.llm.quality import (
    fit_quality_model,
    grade_documents,
    compute_loss_gradients,
)
from rillworks.llm.queries import CLEAN, labels_to_ratings, read_table
from tests.llm.corpus import (
    frame,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    drop_null_ids,
)

RATINGS_SCHEMA = "doc_id long, grade int"


def test_loss_gradients_match_finite_differences():
    levels = np.array([0, 1, 2, 3, 1])
    point = np.array([0.3, -2, 1, 0.5, 4, -1, 0.2, 1.5])

    def loss(values):
        cumulative_probs = sigmoid(values[5:] - values[:5, None])
        return -np.log(
            np.diff(cumulative_probs, prepend=0, append=1)[np.arange(5), levels]
        ).mean()

    numerical_grads = [
        (loss(point + step) - loss(point - step)) / 2e-6 for step in 1e-6 * np.eye(8)
    ]
    assert np.concatenate(
        compute_loss_gradients(point[:5], point[5:], levels)
    ) == pytest.approx(numerical_grads, abs=1e-6)


def test_separates_four_grades_and_handles_edge_case_rows(spark):
    grade_markers = {1: "$$$ " * 20, 2: "dull", 3: "", 4: "lucid"}
    rows = [
        (n, f"{generate_text(n, 30)} {grade_markers[n % 4 + 1]}") for n in range(500)
    ]
    ratings = [(n, n % 4 + 1) for n in range(400)] + [
        (0, 1),
        (450, None),
        (None, 1),
        (777, 9),
    ]
    documents_df = frame(spark, rows + make_edge_case_rows())
    model = fit_quality_model(
        documents_df, spark.createDataFrame(ratings, RATINGS_SCHEMA)
    )
    assert (
        model.grades.tolist() == [1, 2, 3, 4] and (np.diff(model.thresholds) > 0).all()
    )

    actual = grade_documents(documents_df, model, min_grade=3).collect()
    assert len(actual) == len(drop_null_ids(rows + make_edge_case_rows()))
    assert all(
        1 <= row.expected_grade <= 4 and 0 <= row.tail_probability <= 1
        for row in actual
    )
    for row in (row for row in actual if 400 <= row.doc_id < 500):
        assert (round(row.expected_grade), row.keep) == (
            row.doc_id % 4 + 1,
            row.doc_id % 4 >= 2,
        )


def test_detects_unseen_forms_of_toxic_word_by_stem(spark):
    def make_text(n):
        # "grumbl" is a synthetic toxic stem; each document uses it with unique suffixes.
        return generate_text(n, 60) + (f" grumbl{n}a grumbl{n}b" if n % 4 == 0 else "")

    documents_df = frame(spark, [(n, make_text(n)) for n in range(500)])
    ratings_df = spark.createDataFrame(
        [(n, int(n % 4 > 0)) for n in range(300)], RATINGS_SCHEMA
    )
    graded_df = grade_documents(
        documents_df, fit_quality_model(documents_df, ratings_df), min_grade=1
    )
    assert collect_sorted_rows(graded_df.filter("NOT keep").select("doc_id")) == [
        (n,) for n in range(0, 500, 4)
    ]


@pytest.mark.parametrize(
    ("ratings", "expected"), [([], (1, 0, 0, False)), ([(1, 5)], (1, 5, 1, True))]
)
def test_handles_fewer_than_two_grades(spark, ratings, expected):
    documents_df = frame(spark, [(1, "text")])
    model = fit_quality_model(
        documents_df, spark.createDataFrame(ratings, RATINGS_SCHEMA)
    )
    assert collect_sorted_rows(grade_documents(documents_df, model, min_grade=2)) == [
        expected
    ]
    assert grade_documents(documents_df.limit(0), model, min_grade=2).collect() == []


def test_held_out_accuracy_on_recorded_ratings(spark, recorded_dir):
    documents_df = read_table(spark, recorded_dir, "documents")
    ratings_df = labels_to_ratings(read_table(spark, recorded_dir, "labels"))
    model = fit_quality_model(documents_df, ratings_df.filter("doc_id % 4 > 0"))
    held_out_df = grade_documents(documents_df, model, CLEAN).join(
        ratings_df.filter("doc_id % 4 = 0"), "doc_id"
    )
    assert (
        np.mean([row.keep == (row.grade == CLEAN) for row in held_out_df.collect()])
        > 0.93
    )


def test_sample_is_bounded_stratified_and_independent_of_partitioning(spark):
    df = spark.range(5000).selectExpr("id", "IF(id < 30, 'rare', 'common') AS kind")
    sample = collect_sorted_rows(bounded_sample(df, 100, "id", "kind"))
    assert [kind for _, kind in sample] == ["rare"] * 30 + ["common"] * 50
    assert sample == collect_sorted_rows(
        bounded_sample(df.repartition(3), 100, "id", "kind")
    )
