"""Test CLI commands end to end, in the order an operator would run them."""

import pytest

from loadgate.catalog.films import read_films
from loadgate.cli import main
from tests.builders import (
    START_TIME,
    deliveries,
    fixes,
    create_df,
    build_movie_csv,
    collect_sorted_tuples,
    values,
    write,
)


@pytest.fixture
def run(spark, tmp_path):
    settings_yaml = "{warehouse: warehouse, paths: {source_csv: in, rejected_csv: log, export_csv: out}}"
    settings_path = write(tmp_path / "settings.yaml", settings_yaml)
    return lambda command, *args: main([command, settings_path, *map(str, args)])


@pytest.fixture
def stored(tmp_path):
    def write_parquet(name, df):
        df.coalesce(1).write.parquet(str(tmp_path / name))
        return tmp_path / name

    return write_parquet


def test_ingest_fix_deduplicate_and_report(spark, run, stored, warehouse, tmp_path):
    write(tmp_path / "in/a.csv", build_movie_csv({}, {}, {"title": ""}, {"votes": ""}))
    run("ingest")
    untitled_reject_id = min(values(warehouse.read("stg_rejects"), "reject_id"))
    fixes_path = stored(
        "fixes", fixes(spark, (untitled_reject_id, "Title", "Found", START_TIME))
    )
    run("replay-fixes", fixes_path)
    run("dedupe")
    run("catalog")
    run("export-movies", "--single-file")
    assert values(warehouse.read("film_directors"), "title") == [
        "Found",
        "Harbour Lights",
    ]
    assert len(next((tmp_path / "out").glob("*.csv")).read_text().splitlines()) == 3

    report_path = str(tmp_path / "report")
    main(
        ["report", "reject_reason_counts", str(warehouse.root), "--output", report_path]
    )
    assert collect_sorted_tuples(
        spark.read.parquet(report_path), "message", "rejects"
    ) == [("Missing Votes", 1)]

    run("ingest")
    assert values(read_films(spark, str(warehouse.root)), "staged_rows") == [1, 1]

    run("archive-rejects", fixes_path, "2999-01-01")
    assert (warehouse.count("stg_rejects"), warehouse.count("stg_rejects_archive")) == (
        0,
        3,
    )


def test_all_ingest_commands_append_to_same_staging_table(
    spark, run, stored, warehouse, tmp_path
):
    write(tmp_path / "in/a.csv", build_movie_csv({"rating": "8.5"}))
    landing_path = stored("landed", deliveries(spark, {"rating": "8.5"}))
    empty_feeds_df = create_df(
        spark, "feed string, rule_profile string, max_reject_share double", []
    )
    run("ingest-lenient")
    run("ingest-uploads", tmp_path / "in", "--only-new")
    run("ingest-batches", landing_path)
    run("ingest-gated", landing_path, stored("feeds", empty_feeds_df))
    run("stream", "ingest", landing_path)
    run("compact", "stg_movies")
    assert (
        collect_sorted_tuples(warehouse.read("stg_movies"), "rating", "metascore")
        == [(8.5, 76.0)] * 5
    )
    run("dedupe")
    assert values(warehouse.read("stg_movies"), "copies") == [5]


def test_report_with_writes_does_not_modify_warehouse(run, warehouse, tmp_path, capsys):
    write(tmp_path / "in/a.csv", build_movie_csv({}, {}))
    run("ingest")
    main(["report", "dedupe_staging", str(warehouse.root)])
    assert capsys.readouterr().out.count("Harbour Lights") == 1
    assert warehouse.read("stg_movies").count() == 2


def test_lists_all_reports_with_descriptions(capsys):
    main(["reports"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) > 80 and all(line.endswith(".") for line in lines)
