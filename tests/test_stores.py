"""Tests for warehouse and database store guarantees: atomic commits, unique IDs and no data loss."""

from pathlib import Path

import pytest

from loadgate import Warehouse
from loadgate.sources.scratch import measure_size
from loadgate.sources.store import StampColumns
from loadgate.sources.warehouse import ConcurrentChangeError
from tests.builders import create_df, collect_sorted_tuples, values

AUDIT_COLUMNS = StampColumns("row_no", "loaded_at")


@pytest.fixture(params=["warehouse", "database"])
def store(request):
    return request.getfixturevalue(request.param)


def append(store, table, df, audit_columns=None):
    with store.change() as txn:
        return txn.append(table, df, audit_columns)


def test_append_widens_numeric_types_and_rejects_other_type_changes(spark, warehouse):
    append(warehouse, "t", create_df(spark, "x float", [(0.5,)]))
    append(warehouse, "t", create_df(spark, "x double, note string", [(0.1, "new")]))
    assert collect_sorted_tuples(warehouse.read("t")) == [(0.1, "new"), (0.5, None)]
    with pytest.raises(TypeError, match="t.x holds"):
        append(warehouse, "t", create_df(spark, "x string", [("a",)]))


def test_concurrent_transactions_on_same_table_fail_on_second_commit(spark, warehouse):
    other = Warehouse(spark, str(warehouse.root))
    with pytest.raises(ConcurrentChangeError), warehouse.change() as txn:
        txn.append("t", spark.range(5))
        append(other, "t", spark.range(1))
    assert values(warehouse.read("t"), "id") == [0]


def test_concurrent_transactions_on_different_tables_both_commit(spark, warehouse):
    other = Warehouse(spark, str(warehouse.root))
    with warehouse.change() as txn:
        txn.append("mine", spark.range(1), AUDIT_COLUMNS)
        append(other, "theirs", spark.range(1), AUDIT_COLUMNS)
    append(warehouse, "theirs", spark.range(1), AUDIT_COLUMNS)
    assert (
        other.read("mine").count() == 1
        and len(set(values(other.read("theirs"), "row_no"))) == 2
    )


def test_commit_label_is_persisted_and_cannot_be_reused(spark, warehouse):
    with warehouse.change("april"):
        assert not warehouse.is_done("april")
    assert Warehouse(spark, str(warehouse.root)).is_done("april")
    with pytest.raises(ConcurrentChangeError), warehouse.change("april"):
        pass


def test_reopen_reads_only_recent_commits_and_keeps_latest_label_per_series(
    spark, warehouse, tmp_path
):
    with warehouse.change("april") as txn:
        txn.append("t", spark.range(1), AUDIT_COLUMNS)
    for batch_id in range(70):
        with warehouse.change(f"batch {batch_id}", series="stream"):
            pass
    (tmp_path / "warehouse/commits/00000001.json").write_text("not to be read")
    reopened = Warehouse(spark, str(warehouse.root))
    assert list(map(reopened.is_done, ["april", "batch 68", "batch 69"])) == [
        True,
        False,
        True,
    ]
    append(reopened, "t", spark.range(1), AUDIT_COLUMNS)
    assert len(set(values(reopened.read("t"), "row_no"))) == 2


def test_remove_rewrites_only_affected_folders_and_never_reuses_ids(spark, warehouse):
    append(warehouse, "t", spark.range(0, 3), AUDIT_COLUMNS)
    last_id = max(
        values(append(warehouse, "t", spark.range(3, 6), AUDIT_COLUMNS).rows, "row_no")
    )
    unaffected_part, _ = warehouse.parts("t")
    with warehouse.change() as txn:
        txn.remove("t", measure_size(spark.range(4, 9)))
    assert values(warehouse.read("t"), "id") == [0, 1, 2, 3]
    assert unaffected_part in warehouse.parts("t")
    assert (
        min(
            values(append(warehouse, "t", spark.range(1), AUDIT_COLUMNS).rows, "row_no")
        )
        > last_id
    )


def test_registered_external_files_are_never_modified(spark, warehouse, tmp_path):
    path = str(tmp_path / "existing")
    spark.range(90, 93).toDF("row_no").write.parquet(path)
    with warehouse.change() as txn:
        txn.adopt("t", path, AUDIT_COLUMNS)
        appended = txn.append("t", spark.range(1, numPartitions=1), AUDIT_COLUMNS)
        txn.remove("t", measure_size(spark.range(90, 92).toDF("row_no")))
    assert values(appended.rows, "row_no") == [93]
    assert values(warehouse.read("t"), "row_no") == [92, 93]
    assert values(spark.read.parquet(path), "row_no") == [90, 91, 92]


def test_compaction_preserves_rows_and_lists_unused_folders_without_deleting(
    spark, warehouse
):
    for _ in range(2):
        append(warehouse, "t", spark.range(2))
    warehouse.compact("t")
    assert len(warehouse.parts("t")) == 1 and values(warehouse.read("t"), "id") == [
        0,
        0,
        1,
        1,
    ]
    unused = [
        Path(folder.removeprefix("file:")) for folder in warehouse.unused_folders()
    ]
    assert len(unused) == 2 and all(folder.exists() for folder in unused)
