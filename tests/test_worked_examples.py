"""Tests for report queries on small tables with hand-computed expected results.

Each case includes the ties, nulls, NaNs and duplicate rows that the report must handle.
"""

from datetime import date
from math import inf, log, nan

import pyarrow.parquet as pq
import pytest

from loadgate.catalog import queries as catalog
from loadgate.quality import queries as quality
from loadgate.quality.rule_tables import compute_rule_change_impact
from loadgate.rejects import queries as rejects
from tests.builders import (
    START_TIME,
    at,
    deliveries,
    create_df,
    payload,
    create_staged_df,
    stored_rejects,
    collect_sorted_tuples,
)

MOVIE_KEY = ("Harbour Lights", 2014)
RULE_SCHEMA = (
    "rule_id bigint, spec_name string, field_name string, value_type string, is_required boolean, "
    "lower_bound double, upper_bound double"
)
RUN_SCHEMA = (
    "run_id bigint, source_file string, retry_of bigint, started_at timestamp, "
    "finished_at timestamp, rows_read bigint, rows_inserted bigint, rows_rejected bigint"
)
REJECT_LOG_SCHEMA = (
    "source_file string, rank_num string, title string, release_year string, rating string, "
    "votes string, error_reason string"
)


@pytest.fixture
def run(spark, tmp_path):
    """Run a report on the given tables and return sorted rows with floats wrapped in ``approx``."""

    def approx_if_float(value):
        return pytest.approx(value, nan_ok=True) if isinstance(value, float) else value

    def run_query(query, **tables):
        for name, df in tables.items():
            pq.write_table(df.toArrow(), tmp_path / f"{name}.parquet")
        return [
            tuple(map(approx_if_float, row))
            for row in collect_sorted_tuples(query(spark, str(tmp_path)))
        ]

    return run_query


@pytest.fixture
def landed(spark):
    """Build a deliveries DataFrame from column names and rows, duplicating the first record."""

    def build_deliveries(column_names, *rows):
        df = deliveries(spark, *build_row_overrides(column_names, *rows))
        return df.union(df.where("record_id = 1"))

    return build_deliveries


def build_row_overrides(column_names, *rows):
    return [dict(zip(column_names.split(), row)) for row in rows]


def test_film_catalog(spark, run):
    rows = build_row_overrides(
        "title votes genre rating",
        *[
            ("A", 5, None, 1.0),
            ("A", 5, "é", 2.0),
            ("A", 5, "z", nan),
            ("A", 5, "z", 9.0),
        ],
        *[
            ("A", None, "a", 1.0),
            ("a", None, "", None),
            ("a", None, "", nan),
            (None, 9, "x", 1.0),
        ],
    )
    actual = run(catalog.film_catalog, stg_movies=create_staged_df(spark, *rows))
    assert [(r[1], r[2], r[8], r[9], r[12]) for r in actual] == [
        ("A", "z", 9.0, 5, 5),
        ("a", "", nan, None, 2),
    ]


def test_movie_history(run, landed):
    t1, t2, t3 = (at(hours=n) for n in (1, 2, 3))
    rows = [(t2, "NaN"), (t1, "nan"), (t2, "7"), (t3, "7.0"), (t3, "NaN"), (None, "1")]
    actual = run(catalog.movie_history, raw_movies=landed("captured_at rating", *rows))
    assert [(r[3], r[4], *r[7:]) for r in actual] == [
        (1, nan, t1, t2, 2),
        (2, 7.0, t2, t3, 2),
        (3, nan, t3, None, 1),
    ]


def test_golden_record(run, landed):
    raw_df = landed(
        "feed genre director runtime_minutes captured_at",
        ("a", "drama", "", "90"),
        ("a", "War", "Old", "10", None),
        ("b", "Drama", " ", "95"),
        ("c", "", None, "95"),
    )
    assert run(catalog.golden_record, raw_movies=raw_df) == [
        (*MOVIE_KEY, 3, "Drama", None, 95, 76.0, "genre|runtime_minutes")
    ]


def test_feed_trust_scores(run, landed):
    """Two feeds report 6 and a third reports 9, so each iteration has only two distinct weights."""
    ratings = [
        ("a", "6"),
        ("b", "1"),
        ("b", "6"),
        ("c", "9"),
        ("c", "NaN"),
        ("d", "5", "Alone"),
    ]
    majority_weight = outlier_weight = 1.0
    for _ in range(10):
        mean_offset = 3 * outlier_weight / (2 * majority_weight + outlier_weight)
        majority_weight = 1 / (mean_offset**2 + 0.01)
        outlier_weight = 1 / ((3 - mean_offset) ** 2 + 0.01)
    assert run(
        catalog.feed_trust_scores, raw_movies=landed("feed rating title", *ratings)
    ) == [
        ("a", 1, mean_offset**2, majority_weight),
        ("b", 1, mean_offset**2, majority_weight),
        ("c", 1, (3 - mean_offset) ** 2, outlier_weight),
    ]


def test_genre_year_stats(spark, run):
    rows = build_row_overrides(
        "title genre rating votes revenue_millions metascore",
        *[("A", "War, Drama,War", 6.0, 1, 10.0, 50.0)] * 2,
        ("B", "War", 9.0, 3, inf, None),
        ("C", "War", 3.0, 0, 5.0, 60.0),
        ("D", "Noir", nan, 9, None, None),
        ("E", None, 1.0, 1, 1.0, 1.0),
    )
    assert run(catalog.genre_year_stats, stg_movies=create_staged_df(spark, *rows)) == [
        ("Drama", 2014, 1, 6.0, 6.0, 50.0, 10.0, 1.0),
        ("Noir", 2014, 1, None, None, None, None, None),
        ("War", 2014, 3, 6.0, 8.25, 55.0, 15.0, 2.0),
    ]


def test_career_summary(spark, run):
    rows = build_row_overrides(
        "title release_year director actors rating revenue_millions",
        *[("b", 2001, "Kim", "Kim, Lou", 8.0, 1.0)] * 2,
        ("Z", 1999, "Kim", None, 8.0, nan),
        ("A", 2005, "Kim", "Max", nan, None),
    )
    assert run(catalog.career_summary, stg_movies=create_staged_df(spark, *rows)) == [
        ("actor", "Kim", 1, 2001, 2001, 8.0, 1.0, "b"),
        ("actor", "Lou", 1, 2001, 2001, 8.0, 1.0, "b"),
        ("actor", "Max", 1, 2005, 2005, None, None, None),
        ("director", "Kim", 3, 1999, 2005, 8.0, 1.0, "Z"),
    ]


def test_top_films_per_year(spark, run):
    eligible = [("rounded", 8.100000381469727, 1000), ("popular", 8.1, 2000)]
    eligible += [(title, 8.1, 1000) for title in "XYZabcdefg"]
    ineligible = [("few", 9.9, 999), ("nan", nan, 5000), ("null", 9.9, None)]
    rows = build_row_overrides(
        "title rating votes", *ineligible, *eligible[::-1], eligible[0]
    )
    actual = run(catalog.top_films_per_year, stg_movies=create_staged_df(spark, *rows))
    assert [row[1:3] for row in actual] == list(
        enumerate(["rounded", "popular", *"XYZabcde"], 1)
    )


def test_numeric_outliers(spark, run):
    """Of the 20 runtimes, Q1 (5th) is 100 and Q3 (15th) is 110, so the IQR fences are 70 and 140."""
    runtimes = [69, 70, *[100] * 8, *[110] * 8, 140, 141, None]
    rows = [(str(n), 2010 + n % 10, value) for n, value in enumerate(runtimes)]
    undersized_group = [(str(n), 2009, value) for n, value in enumerate(runtimes[1:])]
    films_df = create_staged_df(
        spark,
        *build_row_overrides(
            "title release_year runtime_minutes", *rows, rows[0], *undersized_group
        ),
    )
    assert run(catalog.numeric_outliers, stg_movies=films_df) == [
        ("0", 2010, "runtime_minutes", 69.0, 100.0, 110.0, "low"),
        ("19", 2019, "runtime_minutes", 141.0, 100.0, 110.0, "high"),
    ]


def test_votes_regressions(run, landed):
    raw_df = landed(
        "votes captured_at feed",
        *[
            ("5", at(hours=2)),
            ("9", at(hours=1)),
            ("4", at(hours=2)),
            ("4", at(hours=3)),
        ],
        *[("1", None), ("-1", at(hours=4)), ("2", at(hours=5), "south")],
    )
    assert run(quality.votes_regressions, raw_movies=raw_df) == [
        (1, "north", *MOVIE_KEY, 5, 2, 9),
        (3, "north", *MOVIE_KEY, 4, 1, 5),
    ]


def test_distribution_drift(spark, run, landed):
    """Each bin holds 10% of the baseline. Nine new ratings fall in bin 8 and one in bin 9."""
    null_metrics = dict.fromkeys(
        ["runtime_minutes", "votes", "revenue_millions", "metascore"]
    )
    baseline_df = create_staged_df(
        spark, *(null_metrics | {"rating": n} for n in [*map(float, range(1, 11)), nan])
    )
    raw_df = landed("rating", *[("9",)] * 9, ("9.5",), ("NaN",), ("11",))
    expected_psi = 0.4 * log(5) + 8 * -0.05 * log(0.5)
    assert run(
        quality.distribution_drift, raw_movies=raw_df, stg_movies=baseline_df
    ) == [("north", "rating", 10, expected_psi, True)]


def test_feed_freshness(spark, run, landed):
    capture_times = [
        (START_TIME,),
        (at(seconds=-1.5),),
        (at(days=1, seconds=0.5),),
        (at(days=1),),
        (None,),
    ]
    feeds_df = create_df(spark, "feed string", [("North",)])
    raw_df = landed("captured_at", *capture_times)
    assert run(quality.feed_freshness, raw_movies=raw_df, feeds=feeds_df) == [
        ("North", 0, 0, 0, 0, None, None, None, None),
        ("north", 5, 1, 1, 1, 0, 86401, 86401, at(days=1)),
    ]


def test_reject_rate_spikes(run, landed):
    counts_by_file = {
        "z": (1, 19),
        "a": (4, 20),
        "b": (7, 20),
        "c": (1, 1),
        "d": (0, 1),
        "e": (0, 1),
    }
    rows = [
        (name, at(days=name != "z"), "" if i < reject_count else "T")
        for name, (reject_count, row_count) in (
            counts_by_file | {"f": (12, 20)}
        ).items()
        for i in range(row_count)
    ]
    raw_df = landed("source_file arrived_at title", *rows)
    assert [row[1:] for row in run(quality.reject_rate_spikes, raw_movies=raw_df)] == [
        ("a", 20, 4, 0.2, 2 / 20, False),
        ("b", 20, 7, 0.35, 6 / 40, True),
        ("c", 1, 1, 1.0, 13 / 60, False),
        ("d", 1, 0, 0.0, 14 / 61, False),
        ("e", 1, 0, 0.0, 14 / 62, False),
        ("f", 20, 12, 0.6, 12 / 43, True),
        ("z", 20, 2, 0.1, None, False),
    ]


def test_rule_tables(spark, run, landed):
    rules = [
        (1, "tight", "votes", "integer", True, 10.0, 20.0),
        (2, "tight", "rating", "number", False, None, 5.0),
        (3, "loose", "title", "text", True, 99.0, None),
        (4, "broken", "Votes", "integer", True, None, None),
    ]
    rows = [("9", "NaN"), ("20", " "), (" 10", "5"), ("1.0", "5.1"), (None, "x")]
    raw_df = landed("votes rating", *rows)
    rules_df = create_df(spark, RULE_SCHEMA, rules)
    actual = run(quality.check_cells_by_rules, raw_movies=raw_df, field_rules=rules_df)
    failures = [(*row[:2], *row[4:]) for row in actual]
    assert [row for row in failures if row[1] != 4] == [
        (1, 1, "9", "too_low"),
        (4, 1, "1.0", "not_integer"),
        (4, 2, "5.1", "too_high"),
        (5, 1, None, "missing"),
        (5, 2, "x", "not_number"),
    ]
    assert [row[2:] for row in failures if row[1] == 4] == [(None, "missing")] * 5
    expected_impact = [
        ("broken", "north", 0, 0, 2, 3),
        ("loose", "north", 2, 3, 0, 0),
        ("tight", "north", 1, 1, 1, 2),
    ]
    assert run(quality.rule_change_impact) == expected_impact

    replicated_rules = [
        (rule_id, f"{name} {i}", *rest)
        for i in range(50)
        for rule_id, name, *rest in rules
    ]
    actual = compute_rule_change_impact(
        raw_df.union(raw_df), create_df(spark, RULE_SCHEMA, replicated_rules)
    ).collect()
    expected = [
        (f"{name} {i}", *counts) for i in range(50) for name, *counts in expected_impact
    ]
    assert sorted(map(tuple, actual)) == sorted(expected)
    assert compute_rule_change_impact(raw_df, rules_df.limit(0)).isEmpty()


def test_profile_disagreements(run, landed):
    raw_df = landed(
        "rating metascore", ("8", "76.0"), ("NaN", "76"), ("NaN", "76.0"), ("8", "76")
    )
    assert run(quality.profile_disagreements, raw_movies=raw_df) == [
        (1, "north", "a.csv", "lenient", "Metascore is not an integer"),
        (2, "north", "a.csv", "strict", "Rating out of range 0–10"),
    ]


def test_value_shape_profile(run, landed):
    raw_df = landed(
        "votes", ("9 Min",), ("128 min",), ("$1,204.50",), ("é٣",), ("",), (None,)
    )
    actual = run(quality.value_shape_profile, raw_movies=raw_df)
    assert [row[2:] for row in actual if row[1] == "votes"] == [
        ("", 2, 2 / 7, ""),
        ("$9,9.9", 1, 1 / 7, "$1,204.50"),
        ("9 a", 3, 3 / 7, "128 min"),
        ("é٣", 1, 1 / 7, "é٣"),
    ]


def test_column_profile(run, landed):
    raw_df = landed(
        "genre actors",
        *((genre, None) for genre in ("🎬", "b ", "b ", "\xa0", "", None)),
    )
    stats_by_column = {
        row[0]: row[1:] for row in run(quality.column_profile, raw_movies=raw_df)
    }
    assert stats_by_column["genre"] == (7, 1, 2, 2, 4, 0, 2, 7 / 6, "b ", 2)
    assert stats_by_column["actors"] == (7, 7, 0, 0, 0, None, None, None, None, None)


def test_feed_scorecard(run, landed):
    raw_df = landed(
        "feed source_file arrived_at metascore",
        ("north", "a", at(microseconds=-1), "76.0"),
        ("north", "a", START_TIME, ""),
        ("south", "b", START_TIME, "76"),
    )
    assert run(quality.feed_scorecard, raw_movies=raw_df) == [
        ("feed", "north", "all", 3, 1, 1, 3, 1, 1.0),
        ("feed", "south", "all", 1, 0, 1, 0, 0, 0.0),
        ("feed_day", "north", "2025-03-31", 2, 1, 1, 2, 0, 1.0),
        ("feed_day", "north", "2025-04-01", 1, 0, 1, 1, 1, 1.0),
        ("feed_day", "south", "2025-04-01", 1, 0, 1, 0, 0, 0.0),
        ("total", "all", "all", 4, 1, 2, 3, 1, 0.75),
    ]


def test_backfill_missing_values(run, landed):
    raw_df = landed(
        "revenue_millions metascore captured_at",
        *[
            ("", "50"),
            ("7", "101"),
            ("inf", " "),
            ("-1", "60", None),
            (None, "70", at(hours=3)),
        ],
    )
    assert run(rejects.backfill_missing_values, raw_movies=raw_df) == [
        (1, "revenue_millions", None, None),
        (3, "metascore", 50.0, 1),
        (5, "revenue_millions", 7.0, 2),
    ]


def test_reject_time_to_repair(run, landed):
    repaired_at = at(seconds=1.9)
    rows = [
        ("", START_TIME),
        ("", repaired_at),
        ("1", repaired_at),
        ("", repaired_at),
        ("1", None),
        ("", None),
    ]
    assert run(
        rejects.reject_time_to_repair, raw_movies=landed("votes captured_at", *rows)
    ) == [
        (1, *MOVIE_KEY, 3, 1),
        (2, *MOVIE_KEY, 3, 0),
        (4, *MOVIE_KEY, None, None),
    ]


def test_reject_daily_trend(spark, run):
    rows = [("m; m; ", at(days=day)) for day in (0, 0, 6, 7, 14)]
    rows += [(None, at(microseconds=-1)), ("m", None)]
    rejects_df = stored_rejects(
        spark, *build_row_overrides("error_reason created_at", *rows)
    )
    assert run(rejects.reject_daily_trend, stg_rejects=rejects_df) == [
        ("Unknown error", date(2025, 3, 31), 1, 1, 0),
        ("m", date(2025, 4, 1), 2, 2, 0),
        ("m", date(2025, 4, 7), 1, 3, 0),
        ("m", date(2025, 4, 8), 1, 2, 2),
        ("m", date(2025, 4, 15), 1, 1, 2),
    ]


def test_reject_reason_pairs(spark, run):
    reasons = ["a; B; a", "B; a", "a;  c; ", "B", None]
    rejects_df = stored_rejects(
        spark, *({"error_reason": reason} for reason in reasons)
    )
    assert run(rejects.reject_reason_pairs, stg_rejects=rejects_df) == [
        (" c", "a", 1, 1, 3, 5 / 3),
        ("B", "a", 2, 3, 3, 10 / 9),
    ]


def test_top_bad_values(run, landed):
    rows = [
        ("z",),
        ("",),
        (None, "south"),
        (" ",),
        *((value,) for value in "abcdefghiZ"),
        ("i",),
    ]
    assert run(rejects.top_bad_values, raw_movies=landed("votes feed", *rows)) == [
        ("Missing Votes", 1, "", 2, 2),
        ("Missing Votes", 2, " ", 1, 1),
        ("Votes is not an integer", 1, "i", 2, 1),
        *(
            ("Votes is not an integer", rank, value, 1, 1)
            for rank, value in enumerate("Zabcdefgh", 2)
        ),
    ]


def test_retry_chains(spark, run):
    runs = [(1, None, 0, 5), (2, 1, 1, 7), (3, 1, 2, None), (4, 3, 3, 7)]
    runs += [(5, 4, 3, 2), (6, 9, 9, 1)]
    rows = [
        (run_id, "a", retry_of, at(hours=hour), None, 9, inserted, 0)
        for run_id, retry_of, hour, inserted in runs
    ]
    assert run(rejects.retry_chains, load_runs=create_df(spark, RUN_SCHEMA, rows)) == [
        (1, 1, 0, 4, 12),
        (2, 1, 1, 4, 12),
        (3, 1, 1, 4, 12),
        (4, 1, 2, 4, 12),
        (5, 5, 0, 1, 0),
        (6, 6, 0, 1, 0),
    ]


def test_unpack_reject_payloads(spark, run):
    # The malformed payloads are synthetic test data.
    payloads = [
        '{"title": 1, "Title": " \\u00e9", "Rank": "", "Genre": null, "Z": 2}',
        "{}",
    ]
    payloads += ['{"Title": "a"', '{"Title":"a"},null] junk', None]
    rejects_df = stored_rejects(spark, *({"raw_record": text} for text in payloads))
    assert run(rejects.unpack_reject_payloads, stg_rejects=rejects_df) == [
        (1, True, "", " é", *[None] * 10, "Z|title"),
        (2, True, *[None] * 12, ""),
        *((reject_id, False, *[None] * 13) for reject_id in (3, 4, 5)),
    ]


def test_reconcile_run_counts(spark, run):
    runs = [
        ("a", START_TIME, 5, 3, 2),
        ("a", None, 5, None, 9),
        ("b", START_TIME, 5, 3, 1),
    ]
    runs += [("b", START_TIME, 5, 5, None), ("c", START_TIME, 1, 1, 0)]
    runs_df = create_df(
        spark,
        RUN_SCHEMA,
        ((run_id, r[0], None, START_TIME, *r[1:]) for run_id, r in enumerate(runs)),
    )
    rejects_df = stored_rejects(
        spark, *({"source_file": name} for name in ("a", "a", "c", "", None))
    )
    assert run(
        rejects.reconcile_run_counts, load_runs=runs_df, stg_rejects=rejects_df
    ) == [
        ("", 0, 0, 0, 0, 2, "no_run"),
        ("a", 2, 1, 0, 2, 2, "ok"),
        ("b", 2, 0, 2, 1, 0, "short"),
        ("c", 1, 0, 0, 0, 1, "surplus"),
    ]


def test_reconcile_reject_log(spark, run):
    log_rows = [("a.csv", "1", "T", "2014", "6", None, "x")] * 2 + [
        ("a.csv", *[None] * 5, "x")
    ]
    payloads = [
        payload(title="T", rating=rating, votes="") for rating in ("6", "6.0")
    ] + ["{"]
    rejects_df = stored_rejects(spark, *({"raw_record": text} for text in payloads))
    log_df = create_df(spark, REJECT_LOG_SCHEMA, log_rows)
    assert run(
        rejects.reconcile_reject_log, reject_log=log_df, stg_rejects=rejects_df
    ) == [
        ("a.csv", "1", "T", "2014", "6", "", "x", 2, 1),
        ("a.csv", "1", "T", "2014", "6.0", "", "x", 0, 1),
    ]
