"""Check data quality reports that have no SQL equivalent against exact counts from Python."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit, make_dt_interval, when

from loadgate.datasets.movies import COLUMNS, FILM_KEY, select_valid_values
from loadgate.plans.specs import ingest_dataset, read_spec
from loadgate.quality import feeds, profiles, queries, sketches
from loadgate.sources.tables import read_table
from tests.builders import START_TIME, deliveries, create_df, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def rows(spark, odd_data):
    return read_table(spark, odd_data, "raw_movies").toArrow().to_pylist()


def test_preview_returns_source_rows_and_exact_totals(spark, odd_data, rows):
    validation_counts = Counter(
        collect_sorted_tuples(
            queries.validate_lenient(spark, odd_data).drop("is_valid")
        )
    )
    preview = queries.preview_split(spark, odd_data).collect()
    titles = {
        row["record_id"]: row["title"] and row["title"].strip(" ") for row in rows
    }
    assert (
        not Counter((row.record_id, row.error_reason) for row in preview)
        - validation_counts
    )
    assert all(row.title == titles[row.record_id] for row in preview)

    valid_count = sum(
        count for (_, reason), count in validation_counts.items() if not reason
    )
    totals = {"clean": valid_count, "reject": len(rows) - valid_count}
    expected = {
        (target, i, total) for target, total in totals.items() for i in range(1, 6)
    }
    assert {row[:3] for row in preview} == expected


def test_distinct_estimates_are_nearly_exact_at_low_cardinality(spark, odd_data, rows):
    estimates = collect_sorted_tuples(queries.approx_distinct_profile(spark, odd_data))
    assert len(estimates) == len(COLUMNS) * (len({row["feed"] for row in rows}) + 1)
    for grain, feed, column, non_empty_count, estimate in estimates:
        values = [
            r[column]
            for r in rows
            if r[column] and (grain == "total" or r["feed"] == feed)
        ]
        assert non_empty_count == len(values)
        assert estimate == pytest.approx(len(set(values)), rel=0.05, abs=2)


def test_sketches_stay_within_error_bounds_beyond_capacity(spark):
    row_id = col("id")
    repeated_note = when(row_id % 100 == 0, "").when(row_id % 201 == 1, "rare")
    large_df = spark.range(300_000).select(
        when(row_id < 200_000, "north").otherwise("south").alias("feed"),
        (lit(START_TIME) + make_dt_interval((row_id % 3).cast("int"))).alias(
            "arrived_at"
        ),
        (row_id % 250_000).cast("string").alias("title"),
        lit("2000").alias("release_year"),
        repeated_note.otherwise(row_id.cast("string")).alias("note"),
    )
    distinct_counts_df = sketches.estimate_distinct_counts(
        sketches.build_daily_sketches(large_df, ["title"]), ["title"]
    )
    expected = {"all": 250_000, "north": 200_000, "south": 100_000}
    assert dict(
        collect_sorted_tuples(distinct_counts_df, "feed", "distinct_estimate")
    ) == pytest.approx(expected, rel=0.05)

    ((_, _, *overlap),) = collect_sorted_tuples(
        sketches.estimate_feed_overlap(large_df)
    )
    assert overlap == pytest.approx([250_000, 50_000], abs=12_500)

    ((_, value, count),) = collect_sorted_tuples(
        sketches.find_frequent_values(large_df, ["note"])
    )
    assert (value, count) == ("", pytest.approx(3_000, abs=1_500))

    percentiles_df = sketches.estimate_percentiles(
        large_df.where("feed = 'north'"), ["title"], "feed"
    )
    for pct, estimate in collect_sorted_tuples(percentiles_df, "pct", "estimate"):
        assert estimate == pytest.approx(2_000 * pct, abs=400)


def test_finds_all_frequent_values(spark, odd_data, rows):
    counts = Counter(
        (name, row[name]) for row in rows for name in COLUMNS if row[name] is not None
    )
    estimates = {
        row[:2]: row[2]
        for row in collect_sorted_tuples(
            queries.approx_frequent_values(spark, odd_data)
        )
    }
    assert {key for key, count in counts.items() if count >= 0.01 * len(rows)} <= set(
        estimates
    )
    for key, estimate in estimates.items():
        assert counts[key] >= 0.005 * len(rows) >= abs(estimate - counts[key])


def test_percentiles_use_finite_values_from_valid_and_invalid_rows(spark):
    values = ["NaN", "inf", "x", None, *(f" {number} " for number in range(1, 201))]
    df = create_df(
        spark, "feed string, n string, m string", (("north", value) for value in values)
    )
    actual = collect_sorted_tuples(
        sketches.estimate_percentiles(df, ["n", "m"], "feed")
    )
    assert actual == [
        ("north", "n", pct, 200, 2.0 * pct) for pct in sketches.PERCENTILES
    ]


def test_overlap_of_small_feeds_is_exact(spark, odd_data):
    films = defaultdict(set)
    for feed, *film_key in collect_sorted_tuples(
        select_valid_values(read_table(spark, odd_data, "raw_movies"), FILM_KEY, "feed")
    ):
        films[feed].add(tuple(film_key))
    feed_pairs = combinations(sorted(films), 2)
    expected = [
        (a, b, len(films[a] | films[b]), len(films[a] & films[b]))
        for a, b in feed_pairs
    ]
    assert (
        collect_sorted_tuples(queries.approx_feed_overlap(spark, odd_data)) == expected
    )


def test_inferred_spec_loads_its_source_data(spark, small_data, warehouse, tmp_path):
    path = str(tmp_path / "draft.yaml")
    queries.infer_dataset_spec(spark, small_data, path)
    report = ingest_dataset(read_spec(spark, path), warehouse)
    assert report.rows_read == read_table(spark, small_data, "raw_movies").count()
    assert report.rows_inserted > report.rows_rejected > 0
    assert dict(report.clean.rows.dtypes)["votes"] == "int"


def test_finds_rank_gaps_and_ties_up_to_max_int(spark):
    ranks = ["2", "007", "7", "2147483647", "x"]
    raw_df = deliveries(spark, *({"rank_num": rank} for rank in ranks))
    assert collect_sorted_tuples(
        feeds.find_rank_gaps_and_ties(raw_df.union(raw_df)).drop("source_file")
    ) == [
        (1, 1, "gap", 0),
        (3, 6, "gap", 0),
        (7, 7, "tie", 2),
        (8, 2147483646, "gap", 0),
    ]


def test_empty_table_produces_profile_and_scorecard_total(spark):
    empty_df = deliveries(spark)
    assert collect_sorted_tuples(profiles.profile_columns(empty_df, ["title"])) == [
        ("title", *[0] * 5, *[None] * 5)
    ]
    assert collect_sorted_tuples(feeds.build_scorecard(empty_df)) == [
        ("total", "all", "all", 0, 0, 0, 0, 0, None)
    ]
