import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from loadgate.llm import queries, vector_search
from loadgate.llm.vector_search import build_index, quantize, top_k
from loadgate.plain_sql import get_query_sql
from tests.comparison import assert_tables_equal, run_sql
from tests.llm.corpus import sort_rows, collect_sorted_rows, table

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def search_brute_force(vectors, query_vectors, k):
    results = []
    for query_id, query in query_vectors:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), i)
            for i, v in vectors
            if i != query_id
        ]
        results += [
            (query_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)
        ]
    return sort_rows(results)


def test_query_matches_sql(spark, small_data):
    expected = run_sql(get_query_sql(queries.nearest_vectors), small_data)
    assert_tables_equal(queries.nearest_vectors(spark, small_data).toArrow(), expected)


def test_bounds_prune_most_annuli_without_losing_recall(
    spark, monkeypatch, nothing_fits_broadcast
):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(8, 6))
    centres *= 1000 / np.linalg.norm(centres, axis=1, keepdims=True)
    points = centres[rng.integers(0, 8, 6000)] + rng.normal(0, 20, (6000, 6))
    points[::3] = points[0]
    vectors = list(enumerate(points.astype(int).tolist()))
    query_vectors = vectors[::100]
    visit_counts = []
    original_visit = vector_search._visit
    monkeypatch.setattr(
        vector_search,
        "_visit",
        lambda *args: visit_counts.append(args[1].count()) or original_visit(*args),
    )

    index = build_index(table(spark, vectors, VECTOR_SCHEMA), annulus_rows=1100)
    actual = collect_sorted_rows(
        top_k(index, table(spark, query_vectors, VECTOR_SCHEMA), 5, block_queries=7)
    )

    assert actual == search_brute_force(vectors, query_vectors, 5)
    assert (
        index.entries.groupBy("annulus").count().agg(F.max("count")).first()[0] <= 1100
    )
    assert sum(visit_counts) < len(query_vectors) * index.annuli.count / 2


def test_query_nearest_to_empty_pivot_returns_top_k(spark, monkeypatch):
    centres = np.repeat([[1000, 0], [-100, 0]], 150, axis=0)
    points = centres + np.random.default_rng(2).integers(-9, 10, centres.shape)
    vectors = list(enumerate(points.tolist()))
    query_vectors = vectors[::30]
    original_kmeans = vector_search._kmeans
    # The low-norm vectors are close to this pivot as queries, but far from it in the index.
    monkeypatch.setattr(
        vector_search,
        "_kmeans",
        lambda rows, count: np.vstack([[-1, 0, 0], original_kmeans(rows, count - 1)]),
    )

    index = build_index(table(spark, vectors, VECTOR_SCHEMA))
    actual = collect_sorted_rows(
        top_k(index, table(spark, query_vectors, VECTOR_SCHEMA), 5)
    )

    assert index.entries.where(col("pivot") == 0).isEmpty()
    assert len(actual) == 5 * len(query_vectors)
    assert actual == search_brute_force(vectors, query_vectors, 5)


def test_edge_case_vectors(spark):
    large_value = 3_000_000_001
    valid = [
        (1, [large_value, 1]),
        (2, [large_value, 2]),
        (2, [large_value, 2]),
        (3, [0, 0]),
        (4, []),
        (5, [-7, 0, 9]),
    ]
    invalid = [(6, None), (7, [1, None]), (8, [1 << 40, 0]), (None, [5, 5])]
    df = table(spark, valid + invalid, VECTOR_SCHEMA).withColumns(
        {name: lit("clash") for name in ("id", "pivot", "distance", "query", "score")}
    )
    assert collect_sorted_rows(top_k(build_index(df), df, 9)) == search_brute_force(
        valid, valid, 9
    )


def test_empty_index_returns_no_results(spark):
    index = build_index(table(spark, [], VECTOR_SCHEMA))
    assert (
        collect_sorted_rows(top_k(index, table(spark, [(1, [1, 2])], VECTOR_SCHEMA), 3))
        == []
    )
    with pytest.raises(ValueError):
        top_k(index, table(spark, [], VECTOR_SCHEMA), 0)


def test_quantize_rounds_down_and_nulls_unrepresentable_values(spark, either_ansi_mode):
    vector = [0.5, -0.001, float("nan"), float("-inf"), 1e30, None]
    df = table(spark, [(vector,)], "v array<float>").select(quantize(col("v"), 256))
    assert df.first()[0] == [128, -1, None, None, None, None]
