"""Tests for replaying, archiving and sampling rejected records."""

import json
from collections import Counter

from pyspark.sql.functions import col, floor, lit

from loadgate.datasets.movies import STRICT_MOVIES
from loadgate.rejects import causes, upkeep
from tests.builders import (
    START_TIME,
    at,
    fixes,
    payload,
    stored_rejects,
    collect_sorted_tuples,
    values,
)


def append_rejects(warehouse, rejects_df):
    with warehouse.change() as txn:
        txn.append("stg_rejects", rejects_df)


def test_replay_releases_or_updates_rejects_and_is_idempotent(spark, warehouse):
    # The truncated payload is synthetic test data.
    two_error_payload = payload(votes="", rating="x", note="n")
    payloads = [payload(votes=None), two_error_payload, '{"Ra', payload(title="")]
    append_rejects(
        warehouse, stored_rejects(spark, *({"raw_record": text} for text in payloads))
    )
    fixes_df = fixes(
        spark,
        (1, "Votes", "5", at(hours=2)),
        (1, "Votes", " 6 ", at(hours=2)),
        (1, "Votes", "7", at(hours=1)),
        (2, "Votes", "8", START_TIME),
        (2, "Title", None, START_TIME),
        (3, "Title", "Found", START_TIME),
        (4, "title", "Wrong case", START_TIME),
        (9, "Title", "Unknown reject", START_TIME),
    )
    result_df = upkeep.replay_fixes(fixes_df, STRICT_MOVIES, warehouse)
    assert collect_sorted_tuples(result_df, "reject_id", "is_released", "votes") == [
        (1, True, 6),
        (2, False, None),
        (3, False, None),
    ]
    assert values(warehouse.read("stg_movies"), "votes") == [6]
    updated_row, _, unchanged_row = collect_sorted_tuples(warehouse.read("stg_rejects"))
    assert json.loads(updated_row[2]) == json.loads(
        payload(votes="8", title="", rating="x", note="n")
    )
    assert updated_row[3:] == ("Missing Title; Rating is not a number", START_TIME)
    assert unchanged_row == (4, "a.csv", payloads[3], "x", START_TIME)

    parts_before = warehouse.parts("stg_movies"), warehouse.parts("stg_rejects")
    upkeep.replay_fixes(fixes_df, STRICT_MOVIES, warehouse)
    assert (
        warehouse.parts("stg_movies"),
        warehouse.parts("stg_rejects"),
    ) == parts_before


def test_archiving_is_idempotent(spark, warehouse):
    timestamps = [at(microseconds=-1), at(days=-40), at(days=-40), START_TIME, None]
    append_rejects(
        warehouse, stored_rejects(spark, *({"created_at": ts} for ts in timestamps))
    )
    fixes_df = fixes(spark, (3, "anything", None, START_TIME))
    archived_counts = [
        upkeep.archive_rejects(fixes_df, START_TIME, "stg_rejects", warehouse)
        for _ in range(2)
    ]
    assert archived_counts == [2, 0]
    all_rejects_df = upkeep.read_live_and_archived("stg_rejects", warehouse)
    assert collect_sorted_tuples(
        all_rejects_df, "reject_id", "stored_in", "archive_month"
    ) == [
        (1, "archive", "2025-03"),
        (2, "archive", "2025-02"),
        *((reject_id, "live", None) for reject_id in (3, 4, 5)),
    ]


def test_stratified_sample_covers_rare_reasons_and_ignores_row_order(spark):
    rejects_df = stored_rejects(
        spark, *[{}] * 100, {"error_reason": None}, {"error_reason": ""}
    )
    sample = collect_sorted_tuples(causes.sample_by_reason(rejects_df))
    assert [row[:4] for row in sample] == [
        *(("", row_number, 2, 1.0) for row_number in (1, 2)),
        *(("x", row_number, 100, 5.0) for row_number in range(1, 21)),
    ]
    assert len({row[4] for row in sample}) == 22
    assert (
        collect_sorted_tuples(causes.sample_by_reason(rejects_df.repartition(5)))
        == sample
    )
    assert collect_sorted_tuples(causes.sample_by_reason(rejects_df, seed=1)) != sample


def test_stratified_sample_is_uniform_within_groups(spark):
    rejects_df = spark.range(30_000).select(
        col("id").alias("reject_id"),
        floor(col("id") / 100).cast("string").alias("error_reason"),
        lit("").alias("source_file"),
        lit("{}").alias("raw_record"),
    )
    sampled_ids = values(causes.sample_by_reason(rejects_df), "reject_id")
    decile_counts = Counter(reject_id % 100 // 10 for reject_id in sampled_ids)
    assert len(decile_counts) == 10 and all(
        500 < count < 700 for count in decile_counts.values()
    )
