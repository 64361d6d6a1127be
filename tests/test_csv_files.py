"""Test CSV parsing against Python's csv reader across block sizes, using synthetic files."""

import csv
import gzip
import io
import random

import pytest

from loadgate import Warehouse
from loadgate.operators.joins import BROADCAST_LIMIT_SETTING
from loadgate.plans.quoting import quarantine_malformed_quotes
from loadgate.sources import csv_blocks, csv_files
from loadgate.sources.csv_files import SOURCE_COLUMN, read_csv, read_records
from tests.builders import create_df, collect_sorted_tuples, write

CSV_EDGE_CASES = [
    "a,b\r\n1,x\n2,y\n3,z\n",
    "a,b\n1,x\r\n2,y\r\n",
    "a,b\r1,x\r2,y\r",
    'a,b\n1,x\n5" d,"p\nq",7" e\n2,y\n',
    "a,b,,\n1,2,,\n",
    "Title,title,Title\n1,2,3\n4",
    '\ufeff\n\n\r\n"a\nlong\n\nname",b\n1,2\n',
    'a\n3"\n4\n5" disk',
    'a,b\n"x" y,"z""\r\n",\n""\n\n1,2,3\n',
    'a\n"never\nclosed\n1\n2\n',
    '\ufeffa\n"never\nclosed\n1\n2',
    "\n\n",
    "",
]


def create_session(spark, block_size, **settings):
    session = spark.newSession()
    for key, value in {
        "spark.sql.files.maxPartitionBytes": block_size,
        **settings,
    }.items():
        session.conf.set(key, value)
    session.conf.set("spark.sql.files.maxPartitionNum", 8)
    return session


@pytest.mark.parametrize(
    "block_size, short_text, settings",
    [
        (1 << 27, 1 << 20, {}),
        (40, 1 << 20, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}),
        (3, 1 << 20, {}),
        (25, 4, {BROADCAST_LIMIT_SETTING: -1}),
    ],
    ids=["whole", "small-batches", "tiny-blocks", "long-records-without-broadcast"],
)
def test_read_records_matches_python_csv_at_any_block_size(
    spark, tmp_path, monkeypatch, block_size, short_text, settings
):
    monkeypatch.setattr(csv_blocks, "_SHORT_TEXT", short_text)
    rng = random.Random(7)
    fragments = [*'aé,,""\n\n\r \0', "\r\n", ',"']
    texts = CSV_EDGE_CASES + ["".join(rng.choices(fragments, k=120)) for _ in range(25)]
    expected = []
    for file_no, text in enumerate(texts):
        path = write(tmp_path / f"in/{file_no:02}.csv", text)
        records = list(
            filter(None, csv.reader(io.StringIO(text.removeprefix("\ufeff"), "")))
        )
        expected += [
            (f"file:{path}", record_no, records[0], cells)
            for record_no, cells in enumerate(records)
        ]
    records_df = read_records(
        create_session(spark, block_size, **settings), str(tmp_path / "in")
    )
    assert (
        collect_sorted_tuples(records_df, SOURCE_COLUMN, "record_no", "header", "cells")
        == expected
    )


def test_malformed_quotes_do_not_cause_shuffle_or_reduce_parallelism(
    spark, tmp_path, capsys
):
    path = write(tmp_path / "a.csv", "a,b\n" + '5" disk,"x\ny" z\n' * 500)
    records_df = read_records(create_session(spark, 1000), path)
    records_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert records_df.selectExpr("spark_partition_id()").distinct().count() >= 4
    assert records_df.count() == 501


def test_directory_listing_caps_task_count_without_losing_records(spark, tmp_path):
    sc = spark.sparkContext
    settings = spark.conf.getAll
    max_tasks = max(
        sc.defaultParallelism, int(settings["spark.sql.shuffle.partitions"])
    )
    num_copies = 11 + max_tasks
    for file_no, text in enumerate(
        ['a,b\n,\n1,"x\ny"\n1,"x\ny"\n', "a,b\n", ""] * num_copies
    ):
        write(tmp_path / f"in/{file_no}/part.csv", text)

    sc.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        df = read_csv(spark, str(tmp_path / "in"), header=["a", "b"])
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert (
        collect_sorted_tuples(df, "a", "b")
        == [(None, None)] * num_copies + [("1", "x\ny")] * 2 * num_copies
    )
    assert spark.conf.getAll == settings

    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    (job,) = map(tracker.getJobInfo, tracker.getJobIdsForGroup("listing"))
    assert (
        sum(tracker.getStageInfo(stage_id).numTasks for stage_id in job.stageIds)
        == max_tasks
    )


@pytest.mark.parametrize("block_size", [1 << 27, 2000])
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path, block_size):
    rng = random.Random(11)
    fragments = [*'a,"\\\n\r\t #é🎬\xa0\ufeff\x00', "\r\n", '""', "null"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 5))) for _ in range(6_000)]
    texts[0] = "a cell that spans\n\nseveral blocks\n" * 5000
    input_df = create_df(spark, "a string, b string", zip(texts[::2], texts[1::2]))
    csv_files.write_csv(input_df, str(tmp_path / "out"))
    session = create_session(spark, block_size)
    result_df = read_csv(session, str(tmp_path / "out"), empty_as_null=False)
    assert collect_sorted_tuples(result_df, "a", "b") == collect_sorted_tuples(input_df)


def test_read_csv_handles_edge_case_headers_and_compressed_files(spark, tmp_path):
    text = '\ufeff\n\n\n"a\nb",Title,title,Title,,\r\n1,2,3,4,5,6,7\r\n8\r\n'
    write(tmp_path / "in/[odd].csv", text)
    (tmp_path / "in/{packed}.csv.gz").write_bytes(gzip.compress(text.encode()))
    df = read_csv(spark, str(tmp_path / "in/*")).drop(SOURCE_COLUMN)
    assert df.columns == ["a\nb", "Title", "title", ""]
    assert (
        collect_sorted_tuples(df)
        == [("1", "4", "3", "6")] * 2 + [("8", None, None, None)] * 2
    )


def test_records_with_malformed_quotes_are_quarantined_verbatim(spark, tmp_path):
    records = [
        'a,b"\r\n',
        '"sound\n""one""",\r',
        '1,"x\r\ny\rz" ,5"\n',
        '5" disk\n',
        '5" disk\n',
        '"",,"open""\n2,3\n',
    ]
    path = write(tmp_path / "a.csv", "\n".join(records).replace("\r\n1", "\r1"))
    warehouse = Warehouse(create_session(spark, 16), str(tmp_path / "warehouse"))
    assert collect_sorted_tuples(
        quarantine_malformed_quotes(path, warehouse).drop("source_file")
    ) == [
        (0, 2, "stray_quote", 2, 0),
        (2, 2, "text_after_quote", 3, 2),
        (3, 1, "stray_quote", 1, 0),
        (4, 1, "stray_quote", 1, 0),
        (5, 3, "unclosed", 3, 2),
    ]
    quarantined = collect_sorted_tuples(
        warehouse.read("broken_quotes"), "record_no", "written"
    )
    assert quarantined == [
        (record_no, text) for record_no, text in enumerate(records) if record_no != 1
    ]
