"""Evaluate the ML models on holdout data and on inputs with known results."""

import math
import random
from collections import Counter
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql.functions import col, xxhash64

from loadgate.catalog.credits import GENRE, explode_credits
from loadgate.catalog.films import deduplicate_films
from loadgate.datasets.movies import (
    CHECKED_COLUMNS,
    FILM_KEY,
    MEASURES,
    validate_deliveries,
)
from loadgate.functions.numbers import strict_number
from loadgate.models import (
    failure_clusters,
    genres,
    imputation,
    plausibility,
    queries,
    repairs,
)
from loadgate.sources.tables import read_table
from tests.builders import (
    START_TIME,
    deliveries,
    fixes,
    payload,
    create_staged_df,
    stored_rejects,
    collect_sorted_tuples,
    values,
)


def compute_training_median(spark, data_dir, column):
    valid_df = validate_deliveries(
        read_table(spark, data_dir, "raw_movies").distinct()
    ).clean()
    return median(
        filter(math.isfinite, values(valid_df.where("release_year % 5 != 0"), column))
    )


def compute_relative_median_error(baseline, actual, predicted):
    """Return the median absolute error divided by that of a constant baseline prediction."""
    errors = (abs(a - p) for a, p in zip(actual, predicted, strict=True))
    return median(errors) / median(abs(value - baseline) for value in actual)


def test_revenue_imputation_beats_median_baseline_on_holdout(spark, medium_data):
    rows = queries.impute_revenue(spark, medium_data).collect()
    assert all(0 <= row.predicted < math.inf for row in rows)
    assert all((row.actual is None) == (row.row_role == "missing") for row in rows)
    holdout = np.log1p(
        [(row.actual, row.predicted) for row in rows if row.row_role == "holdout"]
    )
    baseline = np.log1p(compute_training_median(spark, medium_data, "revenue_millions"))
    assert (
        len(holdout) >= 500
        and compute_relative_median_error(baseline, *holdout.T) < 0.8
    )


def test_metascore_imputation_beats_median_baseline_with_calibrated_intervals(
    spark, medium_data
):
    rows = queries.impute_metascore(spark, medium_data).collect()
    assert all(
        0 <= row.range_low <= row.predicted <= row.range_high <= 100 for row in rows
    )
    holdout = [row for row in rows if row.row_role == "holdout"]
    baseline = compute_training_median(spark, medium_data, "metascore")
    assert (
        compute_relative_median_error(
            baseline, *zip(*((row.actual, row.predicted) for row in holdout))
        )
        < 0.9
    )
    assert (
        0.6
        < mean(row.range_low <= row.actual <= row.range_high for row in holdout)
        < 0.95
    )


def test_holdout_values_do_not_leak_into_predictions(spark):
    def predict_revenue(holdout_revenue):
        revenues = map(str, range(1, 40))
        training_rows = (
            {"title": value, "votes": f"{value}00", "revenue_millions": value}
            for value in revenues
        )
        raw_df = deliveries(
            spark,
            {"release_year": "2015", "revenue_millions": holdout_revenue},
            {"revenue_millions": " ", "rating": "NaN", "votes": "2000"},
            {"revenue_millions": "", "title": ""},
            {"revenue_millions": "inf", "release_year": "2015"},
            *training_rows,
        )
        return dict(
            collect_sorted_tuples(
                imputation.estimate_revenue(raw_df), "record_id", "predicted"
            )
        )

    predictions = predict_revenue("1")
    assert predictions == pytest.approx({1: 10, 2: 20}, rel=0.05)
    assert predict_revenue("1e9") == pytest.approx(predictions)


def test_imputation_trains_on_all_records_with_only_two_films(spark):
    low_vote_rows = [
        {"title": "Small", "votes": "10", "metascore": score} for score in ("20", "40")
    ]
    high_vote_rows = [
        {"title": "Large", "votes": "9999", "metascore": score}
        for score in ("70", "90")
    ]
    incomplete_rows = (
        rows[0] | {"metascore": ""} for rows in (low_vote_rows, high_vote_rows)
    )
    predictions_df = imputation.estimate_metascore(
        deliveries(spark, *incomplete_rows, *low_vote_rows, *high_vote_rows)
    )
    assert values(predictions_df, "predicted") == pytest.approx([30, 80], abs=0.1)


def test_predictions_stay_in_range_without_training_data(spark):
    incomplete_rows = (
        {"metascore": "", column: ""} for column in ("revenue_millions", "votes")
    )
    raw_df = deliveries(spark, *incomplete_rows)
    assert collect_sorted_tuples(imputation.estimate_metascore(raw_df)) == [
        (1, "missing", None, 0.0, 0.0, 0.0)
    ]


def test_genre_predictions_beat_majority_class_baseline(spark, medium_data):
    films_df = deduplicate_films(read_table(spark, medium_data, "stg_movies"))
    labels = set(
        collect_sorted_tuples(
            explode_credits(films_df, (GENRE,)), *FILM_KEY, "credit_name"
        )
    )
    ((majority_genre, _),) = Counter(
        genre for _, year, genre in labels if year % 5
    ).most_common(1)
    holdout_df = queries.predict_missing_genre(spark, medium_data).where(
        "row_role = 'holdout'"
    )
    predictions = collect_sorted_tuples(holdout_df, *FILM_KEY, "predicted_genre")
    baseline = mean(
        (title, year, majority_genre) in labels for title, year, _ in predictions
    )
    assert (
        len(predictions) >= 100
        and mean(pred in labels for pred in predictions) > baseline + 0.1
    )


def test_holdout_genres_are_excluded_from_training(spark):
    films_df = create_staged_df(
        spark,
        {"title": "Learned", "genre": " Drama "},
        {"title": "Held out", "genre": "Western", "release_year": 2015},
        {"title": "Lacks one", "genre": " , ", "description": "?!"},
        {"title": "Undescribed", "genre": None, "description": "\xa0"},
    )
    assert collect_sorted_tuples(
        genres.predict_genres(films_df), "title", "row_role", "predicted_genre"
    ) == [
        ("Held out", "holdout", "Drama"),
        ("Lacks one", "missing", "Drama"),
    ]


def test_holdout_column_names_are_predicted_from_values(spark, medium_data):
    rows = queries.match_unknown_columns(spark, medium_data).collect()
    matches = [
        row.predicted_name == row.header_name
        for row in rows
        if row.row_role == "holdout"
    ]
    assert len(matches) >= 100 and mean(matches) > 0.85


def test_anomaly_scores_are_squared_mahalanobis_distances(spark):
    rng = random.Random(6)
    measures = [[rng.randint(0, 300) for _ in MEASURES] for _ in range(60)]
    measures.append([9_000, 1, 1, 1, 1])
    valid_rows = [
        dict(zip(MEASURES, row), title=f"{i:02}") for i, row in enumerate(measures)
    ]
    invalid_rows = [{"votes": None}, {"rating": math.nan}, {"revenue_millions": -1.0}]
    actual = collect_sorted_tuples(
        plausibility.score_anomalies(
            create_staged_df(spark, *valid_rows, *invalid_rows)
        )
    )

    features = np.array(measures, dtype=float)
    features[:, 2:4] = np.log1p(features[:, 2:4])
    centred = features - features.mean(axis=0)
    expected = (centred @ np.linalg.inv(np.cov(features.T)) * centred).sum(axis=1)
    assert [row[2] for row in actual] == pytest.approx(expected)
    assert [row[3] for row in actual] == list(expected > 20.5) and actual[-1][3]


def test_anomaly_score_is_null_for_collinear_features(spark):
    rng = random.Random(8)
    films_df = create_staged_df(
        spark, *({name: rng.randint(1, 9) for name in MEASURES} for _ in range(30))
    )
    scores_df = plausibility.score_anomalies(
        films_df.withColumn("metascore", col("rating") * 10)
    )
    assert set(collect_sorted_tuples(scores_df, "misfit", "is_implausible")) == {
        (None, False)
    }


def test_clusters_explain_most_failure_rate_variance(spark, medium_data):
    rates_df = failure_clusters.compute_failure_rates(
        read_table(spark, medium_data, "raw_movies")
    )
    features = np.array(
        [
            row[1:]
            for row in collect_sorted_tuples(rates_df, "source_file", *CHECKED_COLUMNS)
        ]
    )
    _, _, labels, distances = zip(
        *collect_sorted_tuples(queries.cluster_file_failures(spark, medium_data))
    )
    centroids = np.array(
        [features[np.equal(labels, label)].mean(axis=0) for label in labels]
    )
    assert set(labels) <= set(range(1, 9))
    assert distances == pytest.approx(np.linalg.norm(features - centroids, axis=1))
    assert (
        np.square(distances).sum()
        <= 0.4 * np.square(features - features.mean(axis=0)).sum()
    )


@pytest.mark.parametrize("files", ["a", "abc"])
def test_files_with_identical_failure_rates_share_a_cluster(spark, files):
    raw_df = deliveries(spark, *({"source_file": name, "title": ""} for name in files))
    clusters_df = failure_clusters.cluster_files(raw_df)
    assert len(set(values(clusters_df, "cluster_no"))) == 1
    assert values(clusters_df, "distance") == [0.0] * len(files)


def test_repairs_use_past_rewrites_and_fixes_for_same_film(spark):
    overrides = [
        {"title": "A", "rating": "7,4"},
        {"title": "B", "revenue_millions": ""},
        {"title": "C", "runtime_minutes": "90 min"},
        {"title": "D", "rating": "6,25", "runtime_minutes": "99 min"},
        {"title": "B", "revenue_millions": None},
        {"title": "E", "rating": "66,6", "revenue_millions": ""},
    ]
    rejects_df = stored_rejects(
        spark, *({"raw_record": payload(**fields)} for fields in overrides)
    )
    fixes_df = fixes(
        spark,
        (1, "Rating", "7.4", START_TIME),
        (2, "Revenue (Millions)", " 12.5 ", START_TIME),
        (3, "Runtime (Minutes)", "90?", START_TIME),
    )
    assert collect_sorted_tuples(repairs.suggest_repairs(rejects_df, fixes_df)) == [
        (4, "Rating", "6,25", "6.25", "rewrite", 0.5, 1),
        (5, "Revenue (Millions)", "", "12.5", "same_film", 0.5, 1),
    ]


def test_most_suggested_repairs_match_holdout_fixes(spark, medium_data):
    fixes_df = read_table(spark, medium_data, "reject_fixes")
    is_holdout = xxhash64("reject_id") > 2**62
    rejects_df = read_table(spark, medium_data, "stg_rejects")
    suggestions_df = repairs.suggest_repairs(rejects_df, fixes_df.where(~is_holdout))
    numeric_columns = (
        strict_number(col(name)) for name in ("suggested_value", "new_value")
    )
    pairs = collect_sorted_tuples(
        suggestions_df.join(fixes_df, ["reject_id", "header_name"]).select(
            *numeric_columns
        )
    )
    matches = [suggestion == fix for suggestion, fix in pairs if fix is not None]
    assert len(matches) >= 20 and mean(matches) > 0.6
