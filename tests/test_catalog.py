"""Test catalog maintenance jobs, and check title matching against brute-force comparison."""

import random
from itertools import combinations

import pytest

from loadgate.catalog import credits, films, screening, spellings
from tests.builders import (
    at,
    deliveries,
    create_staged_df,
    collect_sorted_tuples,
    values,
)


def test_repeated_deduplication_accumulates_duplicate_counts(spark, warehouse):
    staged_df = create_staged_df(
        spark, {}, {}, {"genre": ""}, *[{"genre": None, "rating": float("nan")}] * 2
    )
    for expected_removed in (2, 5):
        with warehouse.change() as transaction:
            transaction.append("stg_movies", staged_df)
        assert films.remove_exact_duplicates(warehouse) == expected_removed
    actual = collect_sorted_tuples(warehouse.read("stg_movies"), "genre", "copies")
    assert actual == [(None, 4), ("", 2), ("Drama", 4)]


def test_merging_same_or_older_deliveries_leaves_catalog_unchanged(spark, warehouse):
    films.build_catalog(create_staged_df(spark, {}, {"title": "Kept"}), warehouse)
    updates_df = deliveries(
        spark,
        {"votes": "2", "captured_at": at(hours=9)},
        {"votes": "3", "captured_at": None},
        {"title": " New "},
        {"title": "Kept", "votes": "many"},
    )
    merged_df = films.merge_deliveries(updates_df, warehouse)
    assert collect_sorted_tuples(
        merged_df, "title", "votes", "outcome", "record_id"
    ) == [
        ("Harbour Lights", 2, "updated", 1),
        ("Kept", 1000, "kept", None),
        ("New", 1000, "inserted", 3),
    ]
    assert values(warehouse.read("stg_rejects"), "error_reason") == [
        "Votes is not an integer"
    ]
    for replay_df in (updates_df, updates_df.where("record_id = 2")):
        assert collect_sorted_tuples(
            films.merge_deliveries(replay_df, warehouse)
        ) == collect_sorted_tuples(merged_df)


def test_overwrites_one_link_table_per_credit_type(spark, warehouse):
    film_df = create_staged_df(
        spark, {"genre": None, "director": " Lee, Jr. ", "actors": "B,\xa0,A, B ,b"}
    )
    for _ in range(2):
        credits.write_link_tables(film_df, warehouse)
    assert warehouse.read("film_genres").isEmpty()
    assert values(warehouse.read("film_directors"), "credit_name") == ["Lee, Jr."]
    actors = collect_sorted_tuples(
        warehouse.read("film_actors"), "place", "credit_name"
    )
    assert actors == [(1, "B"), (2, "A"), (3, "b")]


def test_bloom_filter_flags_staged_films_but_not_new_films(spark, warehouse):
    staged_df = create_staged_df(spark, {}, {"title": None}, {"release_year": None})
    screening.write_staged_bloom_filter(staged_df, warehouse)
    incoming_df = deliveries(
        spark, {}, {}, {"release_year": "2015"}, {"title": "Bad", "votes": ""}
    )
    assert collect_sorted_tuples(
        screening.screen_incoming(incoming_df.union(incoming_df), warehouse)
    ) == [
        ("Harbour Lights", 2014, 2, True),
        ("Harbour Lights", 2015, 1, False),
    ]


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


@pytest.fixture(scope="module")
def spelled_films():
    rng = random.Random(2)
    titles = ["".join(rng.choices("aAbéÉ🎬", k=rng.randint(0, 5))) for _ in range(200)]
    return [(title, rng.randint(2000, 2004)) for title in titles]


@pytest.fixture(scope="module")
def expected_pairs(spelled_films):
    return [
        (*a, *b, distance)
        for a, b in combinations(sorted(set(spelled_films)), 2)
        if abs(a[1] - b[1]) <= 1
        and (distance := edit_distance(a[0].replace("A", "a"), b[0].replace("A", "a")))
        <= 1
    ]


def create_staged_titles_df(spark, title_years):
    return create_staged_df(
        spark, *({"title": title, "release_year": year} for title, year in title_years)
    )


def test_similar_pairs_match_brute_force(spark, spelled_films, expected_pairs):
    assert (
        collect_sorted_tuples(
            spellings.find_similar_pairs(create_staged_titles_df(spark, spelled_films))
        )
        == expected_pairs
    )


def test_long_titles_are_compared_without_truncation(spark):
    prefix = "".join(random.Random(4).choices("abcé", k=60_000))
    staged_df = create_staged_titles_df(
        spark, [(prefix + suffix, 2000) for suffix in ("xy", "xz", "yx")]
    )
    assert collect_sorted_tuples(spellings.find_similar_pairs(staged_df)) == [
        (prefix + "xy", 2000, prefix + "xz", 2000, 1)
    ]


@pytest.mark.usefixtures("many_partitions")
def test_clusters_are_connected_components_of_similar_pairs(
    spark, spelled_films, expected_pairs
):
    clusters = {film: {film} for film in spelled_films}
    for pair in expected_pairs:
        merged_cluster = clusters[pair[:2]] | clusters[pair[2:4]]
        clusters |= dict.fromkeys(merged_cluster, merged_cluster)
    count_occurrences = spelled_films.count
    expected = [
        (
            *film,
            count_occurrences(film),
            *min(cluster, key=lambda f: (-count_occurrences(f), f)),
            len(cluster),
        )
        for film, cluster in sorted(clusters.items())
    ]
    assert (
        collect_sorted_tuples(
            spellings.cluster_similar_films(
                create_staged_titles_df(spark, spelled_films)
            )
        )
        == expected
    )
