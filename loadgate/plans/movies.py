"""Load movie CSV files or landed deliveries into the staging and reject tables."""

import logging
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, length, lit, zeroifnull

from loadgate.datasets import movies
from loadgate.operators.validation import Validation, raw_record
from loadgate.plans.load import REJECT_STAMP, Load, LoadReport
from loadgate.plans.reject_logs import RejectLogs, generate_run_name
from loadgate.plans.specs import build_source_load
from loadgate.settings import TABLES, Settings, Tables
from loadgate.sources.store import Store
from loadgate.spec import LENIENT, STRICT, DatasetSpec, Source

logger = logging.getLogger(__name__)

PREVIEW_ROWS = 5


def build_movie_spec(profile: str = STRICT, tables: Tables = TABLES) -> DatasetSpec:
    """Return the movie spec for a rule profile, targeting the given tables."""
    return replace(movies.SPECS[profile], targets=tables.targets)


def build_movie_load(
    spark: SparkSession, path: str, tables: Tables = TABLES, profile: str = STRICT
) -> Load:
    """Build a load for the movie CSV files at ``path``, which may be a file, glob or directory."""
    return build_source_load(
        spark, replace(build_movie_spec(profile, tables), source=Source(path))
    )


def ingest_movies(
    path: str,
    store: Store,
    tables: Tables = TABLES,
    profile: str = STRICT,
    log_path: str = "",
) -> LoadReport:
    """Load movie CSV files using each file's own header, and log rejects if ``log_path`` is set."""
    logs = RejectLogs(store.spark, log_path) if log_path else None
    load = build_movie_load(store.spark, path, tables, profile)
    run_name = generate_run_name(profile)
    if logs is None:
        return load.run(store)
    with store.change() as txn:
        report = load.append_to(txn)
        logs.write_draft(run_name, report.rejects.rows)
    logs.publish(run_name)
    logger.info("%s; their log is %s", report, logs.path_of(run_name))
    return report


def ingest_configured(
    spark: SparkSession, settings: Settings, profile: str = STRICT, source: str = ""
) -> LoadReport:
    """Load files and log rejects using the configured paths; ``source`` overrides the input."""
    path = source or settings.paths.require("source_csv")
    store = settings.open_store(spark)
    return ingest_movies(
        path, store, settings.tables, profile, settings.paths.rejected_csv
    )


def ingest_movies_leniently(spark: SparkSession, settings_path: str) -> LoadReport:
    """Load the configured files with the lenient profile and log a few clean and rejected rows."""
    report = ingest_configured(spark, Settings.read(spark, settings_path), LENIENT)
    for outcome, result in (("clean", report.clean), ("rejected", report.rejects)):
        for row in result.rows.take(PREVIEW_ROWS):
            logger.info("%s: %s", outcome, row.asDict())
    return report


def build_delivery_load(
    deliveries_df: DataFrame,
    tables: Tables = TABLES,
    profile: str = STRICT,
    trace: tuple[str, ...] = (),
) -> Load:
    """Build a load for landed deliveries, with the same payload format as file-based loads."""
    spec = build_movie_spec(profile, tables)
    renamed_df = deliveries_df.withColumnsRenamed(movies.HEADERS)
    payload = raw_record(renamed_df, spec.headers, profile)
    return Load(Validation(renamed_df, spec), col("source_file"), payload, trace)


def votes_sum() -> Column:
    """Return the sum of votes, a control total for reconciling stored movies with their source."""
    return zeroifnull(F.sum("votes")).alias("votes_sum")


def compute_control_totals(store: Store, tables: Tables = TABLES) -> DataFrame:
    """Compute reconciliation totals: row counts, staging sums and distinct IDs per error reason."""
    staging_df = store.read(tables.staging)
    rejects_df = store.read(tables.rejects)
    staging_totals_df = staging_df.groupBy(lit("").alias("error_reason")).agg(
        count("*").alias("row_count"),
        votes_sum(),
        zeroifnull(F.sum(length("description"))).alias("description_chars"),
    )
    reject_totals_df = rejects_df.groupBy("error_reason").agg(
        count("*").alias("row_count"),
        count_distinct(REJECT_STAMP.id_column).alias("distinct_ids"),
    )
    return staging_totals_df.unionByName(reject_totals_df, allowMissingColumns=True)
