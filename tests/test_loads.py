"""End-to-end ingestion tests, from source files to warehouse tables."""

import json
import re

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from loadgate import SpecError
from loadgate.cli import main
from loadgate.datasets import load_packaged_spec
from loadgate.datasets.movies import COLUMNS
from loadgate.plans import audit, export, full_run, gate, restart, specs
from loadgate.plans.movies import ingest_movies, ingest_movies_leniently
from loadgate.plans.reject_logs import RejectLogs
from loadgate.settings import Settings, Tables
from loadgate.sources import csv_files
from loadgate.sources.location import Location
from tests.builders import (
    deliveries,
    create_df,
    build_movie_csv,
    payload,
    create_staged_df,
    stored_rejects,
    collect_sorted_tuples,
    values,
    write,
)

SPARK_ERRORS = (PySparkException, Py4JJavaError)
SPECIAL_CHARS_TEXT = ' "Quoted", back\\slash\\\nnew line é🎬 '

SETTINGS_YAML = """
warehouse: warehouse
paths: {source_csv: in, rejected_csv: logs, export_csv: export}
"""


@pytest.fixture
def settings(tmp_path):
    csv_text = build_movie_csv({}, {"metascore": "76.0"}, {"revenue_millions": ""})
    write(tmp_path / "in/movies.csv", csv_text)
    return write(tmp_path / "settings.yaml", SETTINGS_YAML)


def test_strict_load_preserves_values_and_extra_columns_and_appends_on_rerun(
    warehouse, tmp_path
):
    bad_row = {
        "title": SPECIAL_CHARS_TEXT,
        "votes": "",
        "source_file": "own",
        "error_reason": "own",
    }
    columns = [*COLUMNS, "source_file", "error_reason"]
    csv_text = build_movie_csv(
        {"description": SPECIAL_CHARS_TEXT}, bad_row, columns=columns
    )
    path = write(tmp_path / "a b+c%20.csv", "\ufeff" + csv_text)

    report = ingest_movies(path, warehouse, Tables(staging="good", rejects="bad"))
    assert (report.rows_read, report.rows_inserted, report.rows_rejected) == (2, 1, 1)
    assert values(warehouse.read("good"), "description") == [SPECIAL_CHARS_TEXT.strip()]
    reject = warehouse.read("bad").first()
    assert (reject.source_file, reject.error_reason) == (
        f"file:{path}",
        "Missing Votes",
    )
    assert json.loads(reject.raw_record) == json.loads(payload(**bad_row))

    ingest_movies(path, warehouse, Tables(staging="good", rejects="bad"))
    assert warehouse.read("good").count() == 2
    assert len(set(values(warehouse.read("bad"), "reject_id"))) == 2


def test_missing_column_rejects_all_rows_if_strict_and_raises_if_lenient(
    warehouse, tmp_path
):
    write(tmp_path / "in/a.csv", build_movie_csv({}))
    write(tmp_path / "in/b.csv", build_movie_csv({}, {}, columns=COLUMNS[:-1]))
    with pytest.raises(SPARK_ERRORS, match="b.csv lacks the columns: Metascore"):
        ingest_movies(str(tmp_path / "in"), warehouse, profile="lenient")
    assert not warehouse.has("stg_movies") and not warehouse.has("stg_rejects")
    rejects_df = ingest_movies(str(tmp_path / "in"), warehouse).rejects.rows
    assert values(rejects_df, "error_reason") == ["Missing Metascore"] * 2


def test_irregular_csv_files_load_without_data_loss(warehouse, tmp_path):
    header, row = build_movie_csv({}).splitlines()
    files = {
        "mixed": f"{header}\r\n{row}\n{row}\r{row}\r\n",
        "reordered": build_movie_csv({}, columns=COLUMNS[::-1]),
        "commas": f"{header},,\n{row},,",
        "lower": f"{header},title\n{row},other",
        "repeated": f'{header},null,Title\n{row},own,,a,"b,"\n{row},own',
    }
    for name, csv_text in files.items():
        write(tmp_path / f"in/{name}.csv", csv_text)
    report = ingest_movies(str(tmp_path / "in"), warehouse)
    assert (
        collect_sorted_tuples(report.clean.rows, "title", "metascore")
        == [("Harbour Lights", 76.0)] * 6
    )
    payloads = list(map(json.loads, values(report.rejects.rows, "raw_record")))
    assert sorted(payloads, key=lambda record: record["Title"] is None) == [
        json.loads(payload(title="", null=["a", "b,"])),
        json.loads(payload(title=None, null="own")),
    ]


def test_header_only_file_creates_empty_tables(warehouse, tmp_path):
    assert (
        ingest_movies(write(tmp_path / "a.csv", build_movie_csv()), warehouse).rows_read
        == 0
    )
    assert warehouse.read("stg_movies").columns == COLUMNS


def test_source_name_is_read_from_partition_directory(spark, tmp_path):
    source_names = ["", "landing/a b+c=%41/é.csv"]
    df = create_df(
        spark, "source_file string, cell string", [(name, "x") for name in source_names]
    )
    df.write.partitionBy("source_file").csv(str(tmp_path / "in"), header=True)
    raw_df = csv_files.read_csv(spark, str(tmp_path / "in"))
    assert values(raw_df, csv_files.source_name()) == source_names


def test_lenient_load_omits_empty_fields_and_logs_both_outputs(
    spark, warehouse, settings, caplog
):
    with caplog.at_level("INFO", "loadgate"):
        ingest_movies_leniently(spark, settings)
    assert values(warehouse.read("stg_movies"), "metascore") == [76, 76]
    assert "Revenue (Millions)" not in json.loads(
        warehouse.read("stg_rejects").first().raw_record
    )
    assert (
        "read 3 rows: inserted 2 into stg_movies, rejected 1 into stg_rejects"
        in caplog.text
    )
    assert caplog.text.count("clean: ") == 2 and caplog.text.count("rejected: ") == 1


def test_each_full_run_audits_only_its_own_rejects(spark, warehouse, settings):
    main(["run-all", settings])
    assert collect_sorted_tuples(full_run.run_all(spark, settings).sizes()) == [
        ("clean_export", 0, 2),
        ("reject_log", 0, 2),
        ("rejects_raw", 2, 4),
        ("stg_movies", 1, 2),
        ("stg_rejects", 2, 4),
    ]
    audit_record = json.loads(warehouse.read("rejects_raw").first().raw_record)
    assert (
        ",".join(audit_record)
        == "source_file,rank,title,year,rating,votes,error_reason"
    )


def test_full_run_does_not_rescan_exported_or_audited_data(spark, settings):
    report = full_run.run_all(spark, settings)
    input_files = set(report.sizes().inputFiles())
    scanned = [
        name
        for name, df in report.outputs.items()
        if input_files & set(df.inputFiles())
    ]
    assert scanned == ["stg_rejects", "rejects_raw", "clean_export"]


@pytest.mark.parametrize(
    "rows, clean, bad",
    [
        ([], 0, 0),
        ([{}, {}, {"description": SPECIAL_CHARS_TEXT, "genre": ""}], 3, 0),
        (
            [dict.fromkeys(COLUMNS, ""), {"title": SPECIAL_CHARS_TEXT, "votes": ""}]
            * 2,
            0,
            4,
        ),
    ],
    ids=["no-rows", "only-clean", "only-bad"],
)
def test_full_run_row_counts_match_outputs(spark, settings, tmp_path, rows, clean, bad):
    write(tmp_path / "in/movies.csv", build_movie_csv(*rows))
    report = full_run.run_all(spark, settings)
    row_counts = dict(
        collect_sorted_tuples(report.sizes(), "output_name", "rows_after")
    )
    assert row_counts == {name: df.count() for name, df in report.outputs.items()}
    assert (row_counts["stg_movies"], row_counts["reject_log"]) == (clean, bad)


@pytest.mark.parametrize("single_file", [False, True])
@pytest.mark.parametrize(
    "rows", [[], [{}, dict.fromkeys(COLUMNS)] * 2], ids=["none", "odd"]
)
def test_export_count_includes_null_and_duplicate_rows(
    spark, tmp_path, rows, single_file
):
    export_dir = str(tmp_path / "export")
    assert csv_files.export_csv(
        create_staged_df(spark, *rows), export_dir, single_file
    ) == len(rows)


@pytest.mark.parametrize(
    "owner, step",
    [
        (RejectLogs, "write_draft"),
        (full_run, "append_audit"),
        (full_run, "export_staging"),
    ],
    ids=["log", "audit", "export"],
)
def test_retrying_failed_full_run_writes_each_row_exactly_once(
    spark, settings, monkeypatch, owner, step
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(owner, step, lambda *_: 1 / 0)
        full_run.run_all(spark, settings)
    row_counts_df = full_run.run_all(spark, settings).sizes()
    assert [rows_after for *_, rows_after in collect_sorted_tuples(row_counts_df)] == [
        1,
        2,
        2,
        1,
        2,
    ]
    assert audit.audit_configured_log(spark, settings) == 0


def test_full_run_validates_paths_before_loading(spark, warehouse, settings, tmp_path):
    write(tmp_path / "export", "a file is in the way")
    with pytest.raises(NotADirectoryError):
        full_run.run_all(spark, settings)
    assert not warehouse.has("stg_movies")


def test_strict_and_lenient_logs_keep_existing_file_and_are_audited_once(
    spark, settings, tmp_path
):
    write(tmp_path / "logs", "title\nOld\n")
    main(["ingest", settings])
    main(["ingest-lenient", settings])
    logs = RejectLogs(spark, str(tmp_path / "logs"))
    strict_df, lenient_df = (
        export.read_reject_log(spark, logs.path_of(run)) for run in logs.runs()
    )
    assert values(strict_df, "error_reason") == [
        "Metascore is not an integer",
        "Missing Revenue",
    ]
    assert collect_sorted_tuples(lenient_df, "rating", "error_reason") == [
        ("8.1", "Missing Revenue")
    ]
    assert (tmp_path / "logs").read_text() == "title\nOld\n"
    assert [audit.audit_configured_log(spark, settings) for _ in range(2)] == [4, 1]


def test_existing_tables_with_documented_schema_keep_their_columns(
    spark, warehouse, settings
):
    with warehouse.change() as txn:
        txn.append(
            "stg_movies",
            create_staged_df(spark, {}).withColumnRenamed("release_year", "year"),
        )
        txn.append(
            "stg_rejects", stored_rejects(spark).withColumnRenamed("reject_id", "id")
        )
    columns_before = [
        warehouse.read(table).columns for table in ("stg_movies", "stg_rejects")
    ]
    full_run.run_all(spark, settings)
    assert [
        warehouse.read(table).columns for table in ("stg_movies", "stg_rejects")
    ] == columns_before
    assert values(warehouse.read("stg_movies"), "year") == [2014, 2014]
    assert len(set(values(warehouse.read("stg_rejects"), "id"))) == 2


def test_new_dataset_loads_from_spec_alone(warehouse, settings, tmp_path):
    write(tmp_path / "shops.csv", 'Id,created_at\n1,2025-04-01\n\n0,soon\n"2\n",\n')
    spec = """
        name: shops
        source: {path: shops.csv, multiline: false}
        columns: [{name: id, header: Id, type: long}, {name: created_at, type: date}]
        rules: [{column: id, above: 0}]
    """
    main(["ingest-spec", settings, write(tmp_path / "shops.yaml", spec)])
    assert warehouse.read("stg_shops").dtypes == [
        ("id", "bigint"),
        ("created_at", "date"),
    ]
    reasons = values(warehouse.read("stg_shops_rejects"), "error_reason")
    assert reasons == [
        "Line break in a cell",
        "id out of range; created_at is not a date",
    ]


def test_json_arrays_load_one_row_per_object(spark, warehouse, tmp_path):
    # The customers, email addresses and truncated file are synthetic test data.
    valid_record = {
        "customer_id": " 7 ",
        "customer_name": " Ann ",
        "email": "ann@example.org",
    }
    invalid_ids = [1.0, 0, -(2**63) - 1, None]
    records = [
        valid_record,
        *(valid_record | {"customer_id": value, "extra": [1]} for value in invalid_ids),
    ]
    write(tmp_path / "customers/a.json", json.dumps(records, indent=2))
    write(tmp_path / "customers/b.json", '[{"customer_id": 1}, {"custo')
    write(tmp_path / "customers/c.json", "[]")
    write(tmp_path / "customers/_SUCCESS", "")

    spec = specs.resolve_source_path(
        load_packaged_spec("customer_contacts"), Location(spark, str(tmp_path))
    )
    report = specs.ingest_dataset(spec, warehouse)
    assert collect_sorted_tuples(report.clean.rows, *spec.names) == [
        (7, "Ann", "ann@example.org")
    ]
    payloads = dict(
        collect_sorted_tuples(report.rejects.rows, "error_reason", "raw_record")
    )
    assert values(report.rejects.rows, "error_reason") == [
        "Missing customer_id",
        "Unreadable file",
        *["customer_id is not an integer"] * 2,
        "customer_id must be positive",
    ]
    assert json.loads(payloads["Missing customer_id"])["extra"] == "[1]"
    assert json.loads(payloads["Unreadable file"])["file_text"].endswith('"custo')


def test_empty_json_file_is_rejected(spark, warehouse, tmp_path):
    path = write(tmp_path / "customers/a.json", "")
    spec = specs.resolve_source_path(
        load_packaged_spec("customer_contacts"), Location(spark, str(tmp_path))
    )
    rejects_df = specs.ingest_dataset(spec, warehouse).rejects.rows
    assert collect_sorted_tuples(rejects_df, "source_file", "error_reason") == [
        (f"file:{path}", "Unreadable file")
    ]


def test_interrupted_batch_is_not_committed_and_loads_once_on_restart(spark, warehouse):
    batches = dict.fromkeys(["early", "late"], deliveries(spark, {}, {}, {"title": ""}))

    def interrupt_late_batch(batch, _table):
        if batch == "late":
            raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        restart.load_batches(batches, warehouse, on_write=interrupt_late_batch)
    assert collect_sorted_tuples(restart.summarise_loaded_batches(warehouse)) == [
        ("early", "a.csv", 2, 1, 2000)
    ]
    assert list(restart.load_batches(batches, warehouse)) == ["late"]
    assert restart.load_batches(batches, warehouse) == {}
    assert collect_sorted_tuples(restart.summarise_loaded_batches(warehouse)) == [
        (b, "a.csv", 2, 1, 2000) for b in batches
    ]


def test_quality_gate_quarantines_whole_files_and_applies_feed_rule_profiles(
    spark, warehouse
):
    feed_configs = [
        ("north", "strict", 0.4),
        ("south", "lenient", 0.0),
        ("east", "Lenient", 0.5),
    ]
    feeds_df = create_df(
        spark, "feed string, rule_profile string, max_reject_share double", feed_configs
    )
    feed_names = ["north", "south", "east", "unknown"]
    raw_df = deliveries(
        spark,
        *({"feed": f, "metascore": m} for f in feed_names for m in ("76", "76.0")),
    )

    result_df = gate.ingest_with_quality_gate(raw_df, feeds_df, warehouse)
    assert collect_sorted_tuples(
        result_df, "feed", "rule_profile", "is_held", "rows_inserted"
    ) == [
        ("east", "strict", False, 1),
        ("north", "strict", True, 0),
        ("south", "lenient", False, 2),
        ("unknown", "strict", False, 1),
    ]
    assert values(warehouse.read("stg_rejects"), "feed") == ["east", "unknown"]
    assert collect_sorted_tuples(
        warehouse.read("held_deliveries")
    ) == collect_sorted_tuples(raw_df.where("feed = 'north'"))


def test_audit_uses_log_path_when_source_and_reason_are_missing(warehouse, tmp_path):
    audit.audit_reject_log(write(tmp_path / "empty.csv", "title\n"), warehouse)
    audit.audit_reject_log(write(tmp_path / "void.csv", ""), warehouse)
    path = write(tmp_path / "log.csv", "title,note.1\n X ,\n")
    audit.audit_reject_log(path, warehouse)
    audit_rows = collect_sorted_tuples(
        warehouse.read("rejects_raw"), "source_file", "raw_record", "error_reason"
    )
    assert audit_rows == [(f"file:{path}", '{"title":" X ","note.1":""}', "")]


def test_audit_defaults_missing_columns_and_raises_on_null_reason(spark, warehouse):
    with warehouse.change() as txn:
        audit.append_audit(txn, create_df(spark, "source_file string", [("",)]))
    with pytest.raises(SPARK_ERRORS), warehouse.change() as txn:
        audit.append_audit(
            txn, create_df(spark, "error_reason string", [("x",), (None,)])
        )
    audit_rows = collect_sorted_tuples(
        warehouse.read("rejects_raw"), "source_file", "raw_record", "error_reason"
    )
    assert audit_rows == [("", "{}", "Unknown error")]


def test_audit_batches_are_written_atomically(spark, warehouse):
    # The truncated entry is synthetic test data.
    entries = [
        (1, 1, "{}"),
        (2, 1, '{"source_file": "a", "raw_record": null, "error_reason": ""}'),
        (3, 1, '{"raw_record": "{\\"a\\": 1}"}'),
        (4, 2, '{"raw_record": {"a": 1}}'),
        (5, 2, '{"error_reason": null}'),
        (6, 3, '{"error_rea'),
    ]
    entries_df = create_df(
        spark, "entry_id bigint, batch_id bigint, reject_json string", entries
    )
    report = audit.audit_batches(entries_df, warehouse)
    assert collect_sorted_tuples(report.entries.drop("batch_id")) == [
        (1, True, None, "{}", "Unknown error", 0),
        (2, True, "a", "null", "", None),
        (3, True, None, '"{\\"a\\": 1}"', "Unknown error", None),
        *((entry_id, False, None, None, None, None) for entry_id in (4, 5, 6)),
    ]
    assert collect_sorted_tuples(report.failed_batches) == [(2, 1), (3, 1)]
    assert warehouse.read("rejects_raw").count() == 3


def test_export_overwrites_only_previous_export(spark, warehouse, tmp_path):
    edge_case = {
        "title": SPECIAL_CHARS_TEXT,
        "rating": 8.100000381469727,
        "revenue_millions": float("inf"),
    }
    movies_df = create_staged_df(spark, edge_case, dict.fromkeys(COLUMNS))
    with warehouse.change() as txn:
        txn.append("stg_movies", movies_df.withColumn("file_id", movies_df.votes))
    export_dir = tmp_path / "export"
    csv_files.export_csv(spark.range(9), str(export_dir))

    export.export_staging(warehouse, str(export_dir), single_file=True)
    with pytest.raises(SPARK_ERRORS):
        csv_files.export_csv(
            spark.range(1).selectExpr("string(raise_error('no'))"), str(export_dir)
        )
    assert len(list(export_dir.glob("*.csv"))) == 1 and not list(
        tmp_path.glob("export.draft*")
    )
    assert collect_sorted_tuples(
        export.read_export(spark, str(export_dir), movies_df.schema)
    ) == collect_sorted_tuples(movies_df)

    write(tmp_path / "precious/notes.txt", "keep")
    with pytest.raises(FileExistsError):
        export.export_staging(warehouse, str(tmp_path / "precious"))
    assert (tmp_path / "precious/notes.txt").exists()


def test_database_settings_read_password_from_environment(spark, tmp_path, monkeypatch):
    # These are dummy credentials for the test.
    yaml_text = "database: {host: db.example, name: films, user: loader, password_env: FILMS_SECRET}"
    path = write(tmp_path / "settings.yaml", yaml_text)
    with pytest.raises(SpecError, match="FILMS_SECRET"):
        Settings.read(spark, path)
    monkeypatch.setenv("FILMS_SECRET", "made-up")
    connection = Settings.read(spark, path).database
    assert connection.url == "jdbc:postgresql://db.example:5432/films"
    assert connection.password == "made-up" and "made-up" not in repr(connection)


def test_settings_require_warehouse_or_database(spark, tmp_path):
    with pytest.raises(SpecError, match="either a warehouse or a database"):
        Settings.read(
            spark, write(tmp_path / "settings.yaml", "paths: {source_csv: in}")
        )
