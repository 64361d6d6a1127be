"""Tests for streaming jobs: restarts, crash recovery and late-arriving records."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from loadgate.sources.location import Location
from loadgate.sources.scratch import scratch_path
from loadgate.streaming import deliveries as delivery_jobs
from loadgate.streaming import rejects as reject_jobs
from loadgate.streaming import runner as running
from loadgate.streaming.keyed_table import KeyedTable
from tests.builders import (
    START_TIME,
    at,
    deliveries,
    fixes,
    stored_rejects,
    collect_sorted_tuples,
    values,
    write,
)


@pytest.fixture
def runner(warehouse):
    return running.StreamRunner(warehouse, files_per_batch=1)


@pytest.fixture
def land(tmp_path):
    def write_landing_file(df, folder="landing"):
        target_dir = tmp_path / folder
        target_dir.mkdir(exist_ok=True)
        pq.write_table(
            df.toArrow(), target_dir / f"{len(list(target_dir.iterdir()))}.parquet"
        )
        return str(target_dir)

    return write_landing_file


@pytest.fixture
def crash_after_commit(monkeypatch):
    """Run a query that fails after committing a micro-batch but before Spark checkpoints it."""

    def raise_error(*_):
        raise OSError

    def run_until_crash(start_query):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(running.logger, "info", raise_error)
            start_query().awaitTermination()

    return run_until_crash


def test_batch_replayed_after_crash_is_loaded_exactly_once(
    spark, runner, land, crash_after_commit
):
    df = deliveries(spark, {}, {"title": ""})
    landing_dir = land(df)
    crash_after_commit(lambda: delivery_jobs.start_ingest(runner, landing_dir))
    delivery_jobs.start_ingest(runner, land(df)).awaitTermination()

    assert values(runner.warehouse.read("stg_movies"), "record_id") == [1, 1]
    assert len(set(values(runner.warehouse.read("stg_rejects"), "reject_id"))) == 2


def test_resent_records_are_deduplicated_after_crash(
    spark, runner, land, crash_after_commit
):
    initial_df = deliveries(spark, {"captured_at": None}, {})
    landing_dir = land(initial_df.union(initial_df))
    crash_after_commit(lambda: delivery_jobs.start_dropping_resent(runner, landing_dir))
    land(deliveries(spark, {"captured_at": None}, {}, {}))
    delivery_jobs.start_dropping_resent(runner, landing_dir).awaitTermination()

    assert values(
        runner.warehouse.read(delivery_jobs.DISTINCT_DELIVERIES), "record_id"
    ) == [1, 2, 3]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_bulk_duplicates_are_prefiltered_and_state_has_one_row_per_id(
    spark, runner, land
):
    duplicates_df = deliveries(spark, {}, {}, {}).selectExpr(
        "*", "explode(sequence(1, 2000)) AS copy"
    )
    query = delivery_jobs.start_dropping_resent(
        runner, land(duplicates_df.drop("copy"))
    )
    query.awaitTermination()

    (state,) = query.lastProgress.stateOperators
    assert values(
        runner.warehouse.read(delivery_jobs.DISTINCT_DELIVERIES), "record_id"
    ) == [1, 2, 3]
    assert (
        state.numRowsTotal == 3 and state.customMetrics["numDroppedDuplicateRows"] < 100
    )


def test_late_record_is_counted_in_its_event_time_window(spark, runner, land):
    invalid = {"captured_at": at(minutes=59), "title": ""}
    late = {"captured_at": START_TIME}
    null_event_time = {"captured_at": None}
    batches = [[invalid] * 9 + [{"captured_at": at(days=300)}], [late, null_event_time]]
    for batch in batches:
        delivery_jobs.start_reject_rates(
            runner, land(deliveries(spark, *batch))
        ).awaitTermination()
    assert collect_sorted_tuples(delivery_jobs.reject_rates(runner.warehouse)) == [
        ("north", START_TIME, 10, 9, 0.9, True),
        ("north", at(days=300), 1, 0, 0.0, False),
    ]


def test_late_record_does_not_overwrite_newer_record(spark, runner, land):
    batches = [
        [{"votes": "2", "captured_at": at(days=9)}],
        [{"votes": "1"}, {"captured_at": None}],
    ]
    for batch in batches:
        delivery_jobs.start_latest_films(
            runner, land(deliveries(spark, *batch))
        ).awaitTermination()
    assert collect_sorted_tuples(
        delivery_jobs.latest_films(runner.warehouse), "votes", "rows_seen"
    ) == [(2, 3)]


def test_reject_logs_are_audited_and_aggregated_exactly_once(
    runner, tmp_path, crash_after_commit
):
    log_csv = 'source_file,rank,title,year,rating,votes,error_reason\na,1,"X\nY",,,,m; n; m\n,,,,,,\n'
    write(tmp_path / "logs/first/part.csv", log_csv)
    crash_after_commit(
        lambda: reject_jobs.start_auditing(runner, str(tmp_path / "logs"))
    )
    write(tmp_path / "logs/second/part.csv", log_csv)
    reject_jobs.start_auditing(runner, str(tmp_path / "logs")).awaitTermination()

    assert runner.warehouse.read("rejects_raw").count() == 4
    totals = collect_sorted_tuples(reject_jobs.audit_totals(runner.warehouse))
    assert totals == [("", "", 2), ("a", "m", 2), ("a", "n", 2)]


def test_fixes_match_rejects_regardless_of_arrival_order(spark, runner, land):
    fix_times = {
        1: [at(hours=168), START_TIME],
        2: [at(microseconds=-1), at(hours=168, microseconds=1)],
    }
    fixes_df = fixes(
        spark,
        *(
            (reject_id, "Title", "x", ts)
            for reject_id in fix_times
            for ts in fix_times[reject_id]
        ),
    )
    rejects_df = stored_rejects(spark, {}, {}, {"created_at": None})
    for reject_filter, fix_filter in (
        ("reject_id > 1", "fix_id = 1"),
        ("reject_id = 1", "fix_id > 1"),
    ):
        landing_dirs = land(rejects_df.where(reject_filter)), land(
            fixes_df.where(fix_filter), "fixes"
        )
        reject_jobs.start_matching_fixes(runner, *landing_dirs).awaitTermination()
    assert collect_sorted_tuples(reject_jobs.get_overdue_rejects(runner.warehouse)) == [
        (1, START_TIME, 2, START_TIME, False),
        (2, START_TIME, 0, None, True),
    ]
    assert runner.warehouse.count(reject_jobs.PENDING_FIXES) == 0
    assert runner.warehouse.count("timely_fixes") == 2
    scratch_dir = Location(spark, scratch_path(spark, "probe")).parent
    assert not any(name.startswith("scope") for name in scratch_dir.names())


def test_keyed_table_upsert_compacts_only_periodically(spark, warehouse):
    table = KeyedTable("totals", ["id"], lambda: [F.sum("n").alias("n")])
    part_counts = []
    for batch_size in (5, 3, 3, 1):
        with warehouse.change() as txn:
            table.upsert(txn, spark.range(batch_size).withColumn("n", lit(1)))
        part_counts.append(len(warehouse.parts("totals")))
    assert part_counts == [1, 2, 3, 1]
    assert collect_sorted_tuples(table.read(warehouse)) == [
        (0, 4),
        (1, 3),
        (2, 3),
        (3, 1),
        (4, 1),
    ]
