"""Command-line interface. Run ``python -m loadgate --help`` to list the jobs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from importlib import import_module
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from loadgate.catalog import claims, credits, films
from loadgate.datasets.movies import COLUMNS
from loadgate.plans import (
    audit,
    export,
    full_run,
    gate,
    movies,
    quoting,
    restart,
    revalidation,
    specs,
    uploads,
    withdrawal,
)
from loadgate.rejects import upkeep
from loadgate.session import session_builder
from loadgate.settings import Settings
from loadgate.sources.store import normalise_column_names
from loadgate.sources.uploads import UploadFolder
from loadgate.streaming import deliveries, rejects
from loadgate.streaming.runner import StreamRunner

type Arguments = argparse.Namespace
type Query = Callable[[SparkSession, str], DataFrame]
type Job = Callable[[SparkSession, Settings, Arguments], object]

_QUERY_PACKAGES = ("steps", "plans", "quality", "rejects", "catalog", "models")
_JOBS: dict[str, tuple[Job, dict[str, dict]]] = {}


def _register_job(**arguments: dict) -> Callable[[Job], Job]:
    """Register a function as a subcommand. Arguments with a default or an action become options."""

    def register(job: Job) -> Job:
        _JOBS[job.__name__.replace("_", "-")] = job, arguments
        return job

    return register


def _write_or_show(result: DataFrame, output_dir: str = "") -> None:
    """Write the result as Parquet to a new directory, or show its first rows if none is given."""
    if output_dir:
        result.write.parquet(output_dir)
    else:
        result.show(truncate=60)


def _utc(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


@_register_job(
    source={
        "default": "",
        "help": "CSV file, glob or folder; by default paths.source_csv",
    }
)
def ingest(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """Load movie CSV files with strict validation."""
    movies.ingest_configured(spark, settings, source=args.source)


@_register_job()
def ingest_lenient(spark: SparkSession, _: Settings, args: Arguments) -> None:
    """Load movie CSV files with lenient validation, and show sample rows for each outcome."""
    movies.ingest_movies_leniently(spark, args.settings)


@_register_job()
def audit_log(spark: SparkSession, _: Settings, args: Arguments) -> None:
    """Load the CSV reject log into the audit table."""
    audit.audit_configured_log(spark, args.settings)


@_register_job(entries={"help": "Parquet table of pending reject records"})
def audit_batches(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """Append batches of reject records to the audit table, and show the failed batches."""
    entries = spark.read.parquet(args.entries)
    store = settings.open_store(spark)
    audit.audit_batches(entries, store, settings.tables.audit).failed_batches.show()


@_register_job(
    single_file={
        "action": "store_true",
        "help": "write one file instead of one per task",
    }
)
def export_movies(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """Export the staging table as CSV, replacing the previous export."""
    store = settings.open_store(spark)
    output_dir = settings.paths.require("export_csv")
    export.export_staging(store, output_dir, settings.tables.staging, args.single_file)


@_register_job()
def run_all(spark: SparkSession, _: Settings, args: Arguments) -> None:
    """Run the full pipeline: load, write the reject log, audit it and export."""
    full_run.run_all(spark, args.settings)


@_register_job(specs={"nargs": "+", "help": "YAML dataset specs"})
def ingest_spec(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """Load additional datasets defined by YAML specs."""
    for path in args.specs:
        specs.ingest_dataset(specs.read_spec(spark, path), settings.open_store(spark))


@_register_job(
    folder={},
    only_new={"action": "store_true", "help": "skip files seen before, and copies"},
    accounts={
        "default": "",
        "help": "new folder for the counts; by default they are shown",
    },
)
def ingest_uploads(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """Load a directory of uploaded movie CSV files, and report the result for each file."""
    files = UploadFolder(spark, args.folder)
    spec = movies.build_movie_spec(tables=settings.tables)
    if args.only_new:
        warehouse = settings.open_warehouse(spark)
        uploads.ingest_new_uploads(files, spec, warehouse)
        _write_or_show(
            uploads.get_upload_statuses(warehouse, spec.targets), args.accounts
        )
    else:
        store = settings.open_store(spark)
        uploads.ingest_uploads(files, spec, store)
        _write_or_show(
            uploads.summarise_loaded_uploads(files, store, spec.targets), args.accounts
        )


@_register_job(
    source={
        "default": "",
        "help": "CSV file, glob or folder; by default paths.source_csv",
    }
)
def check_quotes(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """Quarantine CSV records with malformed quoting, and show their locations."""
    source = args.source or settings.paths.require("source_csv")
    _write_or_show(
        quoting.quarantine_malformed_quotes(source, settings.open_store(spark))
    )


@_register_job(deliveries={"help": "Parquet deliveries"})
def ingest_revocable(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """Load deliveries with lineage to support rollback, and keep each film's latest record."""
    raw_deliveries = spark.read.parquet(args.deliveries)
    withdrawal.load_with_lineage(
        raw_deliveries, settings.open_warehouse(spark), settings.tables
    )


@_register_job(
    feed={},
    since={"type": _utc, "help": "ISO date or time of the first faulty arrival"},
)
def withdraw(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """Roll back a feed's deliveries, and restore the film records they overwrote."""
    withdrawal.roll_back_feed(
        args.feed, args.since, settings.open_warehouse(spark), settings.tables
    )


@_register_job()
def revalidate(spark: SparkSession, settings: Settings, _: Arguments) -> None:
    """Move staged rows that fail strict validation to the reject table."""
    revalidation.revalidate(settings.open_warehouse(spark), settings.tables)


@_register_job(
    batches={"nargs": "+", "help": "Parquet folders of deliveries, one per batch"}
)
def ingest_batches(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """Load batches of deliveries, skipping those completed by a previous run."""
    batches = {path: spark.read.parquet(path) for path in args.batches}
    restart.load_batches(batches, settings.open_warehouse(spark), settings.tables)


@_register_job(
    deliveries={"help": "Parquet deliveries"},
    feeds={"help": "Parquet table of feed settings"},
)
def ingest_gated(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """Load deliveries using each feed's profile, blocking files with too many invalid rows."""
    raw_deliveries, feeds = map(spark.read.parquet, (args.deliveries, args.feeds))
    gate.ingest_with_quality_gate(
        raw_deliveries, feeds, settings.open_store(spark), settings.tables
    )


@_register_job(fixes={"help": "Parquet table of corrections"})
def replay_fixes(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """Apply corrections to stored rejects, and stage those that now pass validation."""
    spec = movies.build_movie_spec(tables=settings.tables)
    upkeep.replay_fixes(
        spark.read.parquet(args.fixes), spec, settings.open_warehouse(spark)
    )


@_register_job(
    fixes={"help": "Parquet table of corrections"},
    before={"type": _utc, "help": "ISO date"},
)
def archive_rejects(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """Move old rejects without corrections into the monthly archive."""
    fixes = spark.read.parquet(args.fixes)
    warehouse = settings.open_warehouse(spark)
    upkeep.archive_rejects(fixes, args.before, settings.tables.rejects, warehouse)


@_register_job()
def dedupe(spark: SparkSession, settings: Settings, _: Arguments) -> None:
    """Remove duplicates added by reruns from the staging table."""
    films.remove_exact_duplicates(
        settings.open_warehouse(spark), settings.tables.staging
    )


@_register_job(
    merge={
        "default": "",
        "help": "merge these Parquet deliveries instead of building anew",
    }
)
def catalog(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """Build the film catalogue or merge deliveries into it, and write its link tables."""
    warehouse = settings.open_warehouse(spark)
    tables = settings.tables
    if args.merge:
        films.merge_deliveries(
            spark.read.parquet(args.merge), warehouse, rejects=tables.rejects
        )
    else:
        films.build_catalog(
            normalise_column_names(warehouse.read(tables.staging), *COLUMNS), warehouse
        )
    credits.write_link_tables(warehouse.read(films.CATALOG_TABLE), warehouse)


@_register_job(deliveries={"help": "all Parquet deliveries so far"})
def history(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """Write the version history of the tracked metrics for each feed and film."""
    claims.write_history(
        spark.read.parquet(args.deliveries), settings.open_warehouse(spark)
    )


@_register_job(tables={"nargs": "*"})
def compact(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """Compact the tables' small data directories, and print any unreferenced directories."""
    warehouse = settings.open_warehouse(spark)
    for table in args.tables:
        warehouse.compact(table)
    print(*warehouse.unused_folders(), sep="\n")


@_register_job(
    name={
        "choices": [
            "ingest",
            "drop-resent",
            "reject-rates",
            "latest-films",
            "audit",
            "fixes",
        ]
    },
    folders={
        "nargs": "+",
        "help": "the folder to watch; for fixes, those of rejects and fixes",
    },
    interval={"default": None, "help": "keep running at this pace, such as '1 minute'"},
    files_per_batch={"default": 1000, "type": int},
)
def stream(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """Run a streaming job until all available data is processed, or indefinitely at an interval."""
    tables = settings.tables
    start_query, *targets = {
        "ingest": (deliveries.start_ingest, tables),
        "drop-resent": (deliveries.start_dropping_resent,),
        "reject-rates": (deliveries.start_reject_rates,),
        "latest-films": (deliveries.start_latest_films,),
        "audit": (rejects.start_auditing, tables.audit),
        "fixes": (rejects.start_matching_fixes,),
    }[args.name]
    runner = StreamRunner(
        settings.open_warehouse(spark), args.files_per_batch, args.interval
    )
    start_query(runner, *args.folders, *targets).awaitTermination()


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def named_queries() -> dict[str, Query]:
    """Return all reports and sandbox jobs that take a session and a data directory."""
    return discover_queries(
        *(import_module(f"loadgate.{name}.queries") for name in _QUERY_PACKAGES)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "loadgate", description="Load raw data and check every row."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (job, arguments) in _JOBS.items():
        command = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.add_argument("settings", help="YAML settings file")
        for key, options in arguments.items():
            is_option = "default" in options or "action" in options
            command.add_argument(
                f"--{key.replace('_', '-')}" if is_option else key, **options
            )

    commands.add_parser("reports", help="List the reports.")
    report = commands.add_parser(
        "report", help="Run a report on a data folder or a warehouse."
    )
    report.add_argument("name", choices=named_queries(), metavar="name")
    report.add_argument("data_dir")
    report.add_argument(
        "--output", help="new folder for the result; by default it is shown"
    )
    return parser


def _configure_logging(log_file: str = "") -> None:
    """Log to the console and, if ``log_file`` is set, to a local file."""
    handlers = [logging.StreamHandler()]
    if log_file:
        path = Path(log_file.removeprefix("file:"))
        path.parent.mkdir(parents=True, exist_ok=True)
        handlers.append(logging.FileHandler(path, encoding="utf-8"))
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(message)s", handlers=handlers
    )
    logging.getLogger("loadgate").setLevel(logging.INFO)


def _run_report(spark: SparkSession, args: Arguments) -> None:
    _configure_logging()
    _write_or_show(named_queries()[args.name](spark, args.data_dir), args.output)


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "reports":
        for name, query in named_queries().items():
            print(f"{name:26}{query.__doc__}")
        return

    spark = session_builder().getOrCreate()
    if args.command == "report":
        _run_report(spark, args)
        return
    settings = Settings.read(spark, args.settings)
    _configure_logging(settings.paths.log_file)
    job, _ = _JOBS[args.command]
    job(spark, settings, args)
