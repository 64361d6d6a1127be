"""Test rollback and revalidation of previously loaded data."""

import math

from loadgate import Warehouse
from loadgate.plans import revalidation, withdrawal
from tests.builders import at, deliveries, create_staged_df, collect_sorted_tuples


def test_rollback_matches_load_without_faulty_rows(spark, warehouse, tmp_path):
    faulty_batch = {"feed": "south", "arrived_at": at(days=2)}
    raw_df = deliveries(
        spark,
        {"title": "Reverted", "votes": "1", "feed": "south"},
        {"title": "Reverted", "votes": "2"} | faulty_batch,
        {"title": "Removed"} | faulty_batch,
        {"title": "Kept", "votes": "4", "arrived_at": at(days=3)},
        {"title": "Kept", "captured_at": None} | faulty_batch,
        {"title": ""} | faulty_batch,
        {"title": ""},
    )
    for batch_df in (raw_df, raw_df.where("record_id = 2")):
        withdrawal.load_with_lineage(batch_df, warehouse)
    before_df = warehouse.read(withdrawal.CURRENT_FILMS)
    rolled_back_df = withdrawal.roll_back_feed("south", at(days=2), warehouse)
    effects_df = withdrawal.classify_rollback_effects(
        before_df, rolled_back_df, warehouse
    )
    assert collect_sorted_tuples(
        effects_df.drop("release_year", "rating", "revenue_millions")
    ) == [
        ("Kept", "kept", 4, 4, 1, 1),
        ("Removed", "removed", None, None, 0, 1),
        ("Reverted", "reverted", 1, 1, 1, 2),
    ]

    expected_warehouse = Warehouse(spark, str(tmp_path / "other"))
    withdrawal.load_with_lineage(
        raw_df.where("record_id IN (1, 4, 7)"), expected_warehouse
    )
    tables = ("stg_movies", "stg_rejects", withdrawal.CURRENT_FILMS)
    for table in tables:
        expected_df = expected_warehouse.read(table).drop("reject_id", "created_at")
        assert collect_sorted_tuples(
            warehouse.read(table), *expected_df.columns
        ) == collect_sorted_tuples(expected_df)

    parts_before = list(map(warehouse.parts, tables))
    assert withdrawal.roll_back_feed("south", at(days=2), warehouse).isEmpty()
    assert list(map(warehouse.parts, tables)) == parts_before


def test_revalidation_checks_typed_values_and_moves_rows_unchanged(spark, warehouse):
    cases = [
        (
            {
                "title": "\tPadded ",
                "genre": None,
                "rating": math.nan,
                "metascore": 76.0,
            },
            "",
        ),
        ({"title": "\t", "genre": "", "rating": 8.100000381469727}, "Missing Title"),
        (
            {"metascore": 76.5, "revenue_millions": math.inf},
            "Metascore is not an integer",
        ),
        ({"metascore": math.nan, "genre": None}, "Metascore is not an integer"),
        (
            {"metascore": math.inf, "votes": None},
            "Missing Votes; Metascore is not an integer",
        ),
        ({"metascore": 1e300}, "Metascore out of range 0–100"),
        ({"release_year": None}, "Year is not an integer"),
    ]
    staged_df = create_staged_df(
        spark,
        *(
            overrides | {"rank_num": rank}
            for rank, (overrides, _) in enumerate(cases, 1)
        )
    )
    with warehouse.change() as transaction:
        transaction.append("stg_movies", staged_df)
    assert [revalidation.revalidate(warehouse) for _ in range(2)] == [6, 0]

    result_df = revalidation.read_revalidated_rows(warehouse)
    reasons = [
        reason
        for _, reason in collect_sorted_tuples(result_df, "rank_num", "error_reason")
    ]
    assert reasons == [reason for _, reason in cases]
    assert repr(collect_sorted_tuples(result_df, *staged_df.columns)) == repr(
        collect_sorted_tuples(staged_df)
    )
