"""Tests for uploads with mismatched headers and malformed records. All data is synthetic."""

import json
import os

import pytest
from pyspark.sql.functions import lit, right, unix_millis

from loadgate.catalog.films import remove_exact_duplicates
from loadgate.datasets.movies import COLUMNS, HEADERS, STRICT_MOVIES
from loadgate.plans import uploads as plans
from loadgate.quality.headers import compare_headers
from loadgate.sources.location import Location
from loadgate.sources.uploads import UploadFolder, UploadTable, scan_csv_uploads
from tests.builders import (
    build_movie_csv,
    collect_sorted_tuples,
    uploads,
    values,
    write,
)

TARGET_COLUMNS = STRICT_MOVIES.targets


@pytest.mark.parametrize("kept_in", ["table", "folder"])
def test_each_file_is_parsed_with_its_own_header(spark, tmp_path, kept_in):
    file_texts = [
        ("a", '\ufeff\r\nYear,Title,Year\r\n1,"a ""b"",\r\nc",2\r\n\r\n3,""\r\n'),
        ("b", 'title, Year,Title\n#x\\,y,5" disk,surplus'),
        ("c", None),
        ("d", ""),
        ("e", "Title\nlone\rreturn"),
    ]
    for file_id, (_, text) in enumerate(file_texts, 1):
        write(tmp_path / f"in/{file_id}", text or "")
    folder = UploadFolder(
        spark, str(tmp_path / "in"), right("source_file", lit(1)).cast("int")
    )
    source = folder if kept_in == "folder" else UploadTable(uploads(spark, *file_texts))
    headers = {"title": "Title", "year": "Year"}
    expected = [(1, None, None), (1, 'a "b",\nc', "2"), (2, '5" disk', None)]
    expected.append((5, "lone\rreturn", None))
    assert collect_sorted_tuples(scan_csv_uploads(source, headers)) == expected
    assert values(scan_csv_uploads(source, headers, empty_as_null=False), "year") == [
        ""
    ] * 3 + ["2"]


@pytest.fixture
def nested_uploads(tmp_path):
    """Write uploads and non-data files under ``in`` and return each upload's text by path."""
    file_texts = {
        "a.csv": "a",
        "_a.csv": "b",
        "é %20/x/_a.csv": "c",
        "_old.d/e": "d",
        "x/empty": "",
    }
    for name, text in (
        file_texts | dict.fromkeys(["_SUCCESS", "x/.a", "_tmp/a.csv"], "-")
    ).items():
        write(tmp_path / "in" / name, text)
    (tmp_path / "in/dangling").symlink_to(tmp_path / "nowhere")
    return file_texts


def collect_file_texts(folder):
    rows = folder.texts("text").collect()
    assert len(rows) == folder.files.count()
    return sorted((row.source_file.rpartition("/in/")[2], row.text) for row in rows)


def test_mounted_folder_is_listed_and_copied_on_executors(
    spark, tmp_path, nested_uploads, monkeypatch
):
    path = str(tmp_path / "i*")
    expected = sorted(file[:2] for file in Location(spark, path).files())
    for method_name in ("_entries", "copy_to"):
        monkeypatch.setattr(
            Location, method_name, lambda *_: pytest.fail("done outside a task")
        )

    folder = UploadFolder(spark, path)

    listing_df = folder.files.select("source_file", unix_millis("arrived_at"))
    assert sorted(map(tuple, listing_df.collect())) == expected
    assert collect_file_texts(folder) == sorted(nested_uploads.items())


def test_reads_all_matching_files_from_hadoop_only_filesystem(
    spark, tmp_path, nested_uploads
):
    mount_key = "fs.viewfs.mounttable.uploads.link./in"
    spark._jsc.hadoopConfiguration().set(mount_key, (tmp_path / "in").as_uri())
    folder = UploadFolder(spark, "viewfs://uploads/in/*.csv")
    assert sorted(values(folder.files, "source_file")) == [
        "viewfs://uploads/in/_a.csv",
        "viewfs://uploads/in/a.csv",
    ]
    assert collect_file_texts(folder) == [("_a.csv", "b"), ("a.csv", "a")]


@pytest.mark.parametrize("name", ["empty", "missing"])
def test_empty_or_missing_folder_lists_no_files(spark, tmp_path, name):
    (tmp_path / "empty").mkdir()
    assert UploadFolder(spark, str(tmp_path / name)).files.isEmpty()


def test_headers_are_compared_exactly(spark):
    columns_without_genre = [name for name in COLUMNS if name != "genre"]
    uploads_df = uploads(
        spark,
        ("a", "\ufeff" + build_movie_csv(columns=columns_without_genre)),
        (
            "b",
            build_movie_csv(columns=["x", "title", *COLUMNS[:-1], "metascore ", "x"]),
        ),
        ("c", None),
    )
    assert collect_sorted_tuples(compare_headers(uploads_df, STRICT_MOVIES)) == [
        (1, 11, "Genre", "", "", False, True, True),
        (2, 15, "Metascore", "x|metascore ", "x|Title", True, False, False),
        (3, 0, "|".join(HEADERS.values()), "", "", False, False, False),
    ]


def test_ragged_records_are_quarantined_with_all_fields(spark, warehouse):
    uploads_df = uploads(spark, ("a", 'x,y\n"1\n1",2\n\n3\n4,5," 6,",\n'))
    ragged_df = plans.quarantine_ragged(UploadTable(uploads_df), warehouse)
    assert collect_sorted_tuples(ragged_df) == [
        (1, 2, 2, 1, None),
        (1, 3, 2, 4, " 6,|"),
    ]
    assert values(warehouse.read("ragged_records"), "cells") == [
        '["3"]',
        '["4","5"," 6,",""]',
    ]


def test_loads_mixed_schema_folder_and_reports_every_file(spark, warehouse, tmp_path):
    write(
        tmp_path / "in/a.csv",
        build_movie_csv({}, {"votes": "5"}, columns=COLUMNS[::-1]),
    )
    write(
        tmp_path / "in/b.csv",
        build_movie_csv({"screens": "3"}, columns=[*COLUMNS[1:], "screens"]),
    )
    write(tmp_path / "in/c.csv", build_movie_csv())
    write(tmp_path / "in/empty.csv", "")
    write(tmp_path / "in/z y%20/_late.csv", build_movie_csv({"votes": "7"}))
    write(tmp_path / "in/_SUCCESS", "")
    folder = UploadFolder(spark, str(tmp_path / "in"))
    report = plans.ingest_uploads(folder, STRICT_MOVIES, warehouse)

    summary_df = plans.summarise_loaded_uploads(folder, warehouse, TARGET_COLUMNS).drop(
        "file_id"
    )
    assert [
        (row[0].rpartition("/")[2], *row[1:])
        for row in collect_sorted_tuples(summary_df)
    ] == [
        ("a.csv", 2, 2, 0, 1005),
        ("b.csv", 1, 0, 1, 0),
        ("c.csv", 0, 0, 0, 0),
        ("empty.csv", 0, 0, 0, 0),
        ("_late.csv", 1, 1, 0, 7),
    ]
    assert json.loads(report.rejects.rows.first().raw_record)["screens"] == "3"


@pytest.mark.parametrize("first_run", ["file_id <= 2", "file_id IN (2, 5)"])
def test_incremental_load_result_is_independent_of_batch_boundaries(
    spark, warehouse, first_run
):
    original = build_movie_csv({}, {"title": ""})
    corrected = build_movie_csv({}, {}, {})
    uploads_df = uploads(
        spark,
        ("a", original),
        ("b", original),
        ("a", corrected),
        ("a", None),
        ("a", original),
    )
    plans.ingest_new_uploads(
        UploadTable(uploads_df.where(first_run)), STRICT_MOVIES, warehouse
    )
    plans.ingest_new_uploads(UploadTable(uploads_df), STRICT_MOVIES, warehouse)
    assert (
        plans.ingest_new_uploads(UploadTable(uploads_df), STRICT_MOVIES, warehouse)
        is None
    )

    assert collect_sorted_tuples(
        plans.get_upload_statuses(warehouse, TARGET_COLUMNS)
    ) == [
        (1, "a", "replaced", 0, 0),
        (2, "b", "duplicate", 0, 0),
        (3, "a", "loaded", 3, 0),
        (4, "a", "failed", 0, 0),
        (5, "a", "duplicate", 0, 0),
    ]
    assert warehouse.read(TARGET_COLUMNS.rejects).isEmpty()


def test_folder_is_loaded_incrementally(spark, warehouse, tmp_path):
    original = build_movie_csv({}, {"votes": "5"})
    corrected = build_movie_csv({"votes": "5"}, {})
    for run_index, file_texts in enumerate(
        [{"a": original, "b": original, "c": ""}, {"a": corrected}]
    ):
        for file_index, (name, text) in enumerate(file_texts.items()):
            os.utime(
                write(tmp_path / f"in/{name}", text),
                (0, 1000 * run_index + file_index + 1),
            )
        folder = UploadFolder(spark, str(tmp_path / "in"))
        plans.ingest_new_uploads(folder, STRICT_MOVIES, warehouse)
    statuses = collect_sorted_tuples(
        plans.get_upload_statuses(warehouse, TARGET_COLUMNS).drop("file_id")
    )
    assert [(name[-1], *rest) for name, *rest in statuses] == [
        ("a", "loaded", 2, 0),
        ("a", "replaced", 0, 0),
        ("b", "duplicate", 0, 0),
        ("c", "loaded", 0, 0),
    ]


def test_replacing_upload_keeps_deduplicated_row_shared_with_another_upload(
    spark, warehouse
):
    file_texts = [
        ("a", build_movie_csv({}, {"votes": "1"})),
        ("b", build_movie_csv({})),
        ("a", build_movie_csv()),
    ]
    plans.ingest_new_uploads(
        UploadTable(uploads(spark, *file_texts[:2])), STRICT_MOVIES, warehouse
    )
    assert remove_exact_duplicates(warehouse) == 1
    plans.ingest_new_uploads(
        UploadTable(uploads(spark, *file_texts)), STRICT_MOVIES, warehouse
    )
    assert values(warehouse.read(TARGET_COLUMNS.staging), "votes") == [1000]
