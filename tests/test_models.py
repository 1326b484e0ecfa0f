"""Tests for the models using holdout accuracy, synthetic ground truth and brute-force baselines."""

import math
import random
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, count

from rillworks.operators import clustering, kmeans, mixture
from rillworks.plans.crime.clusters import (
    compute_area_shares,
    cluster_areas,
    crime_area_clusters,
)
from rillworks.plans.crime.forecast import crime_area_forecast, forecast_year
from rillworks.plans.crime.records import SERIES_KEY, get_monthly_figures
from rillworks.plans.words.themes import fit_theme_model, message_themes, themes_job
from rillworks.sources.tables import (
    CRIME_RECORDS,
    CRIME_SCHEMA,
    RECORD_SCHEMA,
    TEXT_MESSAGES,
)
from tests.comparison import collect_rows
from tests.running import append_input_rows, run_to_completion
from tests.tables import record, write_tables


def test_forecast_beats_series_mean_baseline_on_holdout_year(spark, recorded_dir):
    monthly_df = get_monthly_figures(CRIME_RECORDS.read(spark, recorded_dir))
    baseline_df = (
        monthly_df.filter("year < 2016")
        .groupBy(*SERIES_KEY)
        .agg(avg("convictions").alias("mean"))
    )
    forecast_df = crime_area_forecast(spark, recorded_dir)
    holdout_df = monthly_df.filter("year = 2016").join(
        forecast_df, [*SERIES_KEY, "month"]
    )
    holdout_df = holdout_df.join(baseline_df, [*SERIES_KEY])
    mse_exprs = (
        avg((col(name) - col("convictions")) ** 2) for name in ("forecast", "mean")
    )
    row_count, forecast_mse, baseline_mse = holdout_df.agg(
        count("*"), *mse_exprs
    ).first()
    assert row_count >= 1_000 and forecast_mse <= 0.8 * baseline_mse


def test_forecasts_are_complete_finite_and_free_of_data_leakage(
    spark, strained_spark, awkward_dir
):
    outliers = [
        ("Huge", None, "Taking", "Carts", "1e308", "2015", str(i)) for i in (1, 2, 3)
    ]
    outliers += [("Ancient", None, "Alone", "Carts", "-4", "0000", "1")]

    def load_history(session):
        outliers_df = session.createDataFrame(outliers, CRIME_SCHEMA)
        return CRIME_RECORDS.read(session, awkward_dir).union(outliers_df)

    forecasts = sorted(collect_rows(forecast_year(load_history(spark))))
    train_series = collect_rows(
        get_monthly_figures(load_history(spark))
        .filter("year < 2016")
        .select(*SERIES_KEY)
    )
    expected_keys = sorted(
        (*series, month) for series in set(train_series) for month in range(1, 13)
    )
    assert [row[:4] for row in forecasts] == expected_keys
    assert all(0 <= row[4] < math.inf for row in forecasts)
    without_2016_df = load_history(strained_spark).filter("year != '2016'")
    assert sorted(collect_rows(forecast_year(without_2016_df))) == forecasts


def best_kmeans_inertia(points, num_clusters, restarts=300):
    rng = np.random.default_rng(0)
    best_inertia = math.inf
    for _ in range(restarts):
        centroids = rng.choice(points, num_clusters, replace=False)
        for _ in range(15):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == i].mean(axis=0) for i in np.unique(labels)]
            )
        best_inertia = min(best_inertia, distances.min(axis=1).sum())
    return best_inertia


def check_convergence_and_get_inertia(spark, folder):
    """Assert each area is assigned to its nearest centroid; return feature vectors and inertia."""
    shares = collect_rows(compute_area_shares(CRIME_RECORDS.read(spark, folder)))
    assignments = sorted(collect_rows(crime_area_clusters(spark, folder)))
    assert [row[:2] for row in assignments] == sorted(
        {(area, total) for area, _, total, _ in shares}
    )

    share_by_key = {(area, category): share for area, category, _, share in shares}
    categories = sorted({category for _, category in share_by_key})
    points = np.array(
        [
            [share_by_key.get((row[0], name), 0) for name in categories]
            for row in assignments
        ]
    )
    labels = np.array([row[2] for row in assignments])
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == i].mean(axis=0) for i in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert list(distances.argmin(axis=1)) == list(labels)
    assert [row[3] for row in assignments] == pytest.approx(distances.min(axis=1))
    return points, distances.min(axis=1).sum()


@pytest.mark.parametrize("tables", ["recorded_dir", "awkward_dir"])
def test_area_clustering_converges_with_near_optimal_inertia(spark, request, tables):
    points, inertia = check_convergence_and_get_inertia(
        spark, request.getfixturevalue(tables)
    )
    assert inertia <= 1.25 * best_kmeans_inertia(points, 5)


def test_finds_clusters_defined_by_many_low_weight_categories(spark, tmp_path):
    """Each cluster spans 80 exclusive categories, so none of them ranks highly by weight."""
    shares = [
        (area, f"type{area % 5}-{i}", 10) for area in range(300) for i in range(80)
    ]
    shares += [(area, f"own{area}", 90) for area in range(300)]
    rows = [
        (f"Z{area:03}", None, name, None, str(value), None, None)
        for area, name, value in shares
    ]
    points, inertia = check_convergence_and_get_inertia(
        spark, write_tables(tmp_path, crime_records=rows)
    )
    true_inertia = sum(
        ((points[i::5] - points[i::5].mean(axis=0)) ** 2).sum() for i in range(5)
    )
    assert inertia <= 1.25 * true_inertia


def test_feature_collisions_leave_no_empty_clusters(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "WIDTH", 1)
    axes = ["main"] * 3 + ["minor", "minor", "rare"]
    rows = [(i, axis, 1.0) for i, axis in enumerate(axes)]
    clustered_df = clustering.cluster_points(
        spark.createDataFrame(rows, ["point", "axis", "value"]), 3
    )
    assert sorted(collect_rows(clustered_df.groupBy("cluster").max("distance"))) == [
        (0, 0),
        (1, 0),
        (2, 0),
    ]


def test_area_shares_include_only_positive_values(spark):
    values = [("A", "1"), ("A", " 2 "), ("B", "1"), ("B", "-5"), ("C", "0")]
    values += [(None, "9"), ("B", "x")]
    rows = [
        ("Z1", None, category, None, value, None, None) for category, value in values
    ]
    shares_df = compute_area_shares(spark.createDataFrame(rows, CRIME_SCHEMA))
    assert sorted(collect_rows(shares_df)) == [
        ("Z1", "A", 4.0, 0.75),
        ("Z1", "B", 4.0, 0.25),
    ]


@pytest.mark.parametrize("distinct_profiles", [0, 1, 5])
def test_rare_profiles_get_separate_clusters_among_many_duplicates(
    spark, distinct_profiles
):
    exponents = [*range(distinct_profiles), *[0] * 300 * bool(distinct_profiles)]
    rows = [
        (f"Z{area}", None, category, None, str(value), None, None)
        for area, exponent in enumerate(exponents)
        for category, value in (("A", 1), ("B", 30**exponent))
    ]
    assignments = collect_rows(cluster_areas(spark.createDataFrame(rows, CRIME_SCHEMA)))
    assert {row[2] for row in assignments} == set(range(distinct_profiles))
    assert sum(row[3] for row in assignments) == pytest.approx(0)


def make_themed_records(offsets, themes):
    """Yield synthetic messages whose theme is ``offset % themes``."""
    rng = random.Random(offsets[0])
    for offset in offsets:
        theme_words = [f"Theme{offset % themes}x{rng.randrange(40)}!" for _ in range(4)]
        common_words = [f"common{rng.randrange(25)}" for _ in range(5)]
        yield record(" ".join(theme_words + common_words), offset)


def test_model_recovers_true_themes_and_generalizes_to_unseen_messages(spark, settings):
    settings = replace(settings, jobs={themes_job.name: {"themes": 4}})
    append_input_rows(
        settings, TEXT_MESSAGES, make_themed_records(range(1_200), themes=4)
    )
    label_counts = defaultdict(Counter)
    for _, offset, theme, name, _ in collect_rows(
        run_to_completion(spark, settings, themes_job)
    ):
        label_counts[offset % 4][theme, name] += 1
    label_map = {
        true_theme: counts.most_common(1)[0][0]
        for true_theme, counts in label_counts.items()
    }
    assert all(
        name.startswith(f"theme{true_theme}x")
        for true_theme, (_, name) in label_map.items()
    )

    append_input_rows(
        settings, TEXT_MESSAGES, make_themed_records(range(2_000, 2_400), themes=4)
    )
    predictions = collect_rows(
        run_to_completion(spark, settings, themes_job).filter("offset_no >= 2000")
    )
    assert (
        sum((theme, name) == label_map[i % 4] for _, i, theme, name, _ in predictions)
        >= 0.98 * 400
    )


def test_finds_theme_with_only_rare_terms(spark):
    """Each of the 6,000 terms in three synthetic themes is more frequent than any in the fourth."""
    rng = random.Random(1)
    message_specs = [(theme, 2_000) for theme in range(3) for _ in range(8_000)] + [
        (3, 1_000)
    ] * 1_500
    texts = (
        " ".join(f"t{theme}x{i}" for i in rng.sample(range(vocab_size), 12))
        for theme, vocab_size in message_specs
    )
    records_df = spark.createDataFrame(
        [record(text, i) for i, text in enumerate(texts)], RECORD_SCHEMA
    )
    rare_theme_df = fit_theme_model(records_df, themes=4).label(
        records_df.filter("offset_no >= 24000")
    )
    assert (
        sum(row[3].startswith("t3x") for row in collect_rows(rare_theme_df))
        >= 0.95 * 1_500
    )


def test_every_message_with_a_word_gets_a_theme(spark, tmp_path, monkeypatch, caplog):
    monkeypatch.setattr(mixture, "MAX_PASSES", 1)
    values = [None, "", b"\xe9", "seen once", "x", *["well known"] * 3]
    folder = write_tables(
        tmp_path, text_messages=[record(v, i) for i, v in enumerate(values)]
    )
    predictions = sorted(collect_rows(message_themes(spark, folder)))
    assert [row[2] is None for row in predictions] == [True] * 3 + [False] * 5
    assert "has not settled" in caplog.text
