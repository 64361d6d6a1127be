"""Demo queries that run the loads on a data directory's tables and return the stored results."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from loadgate.datasets import load_packaged_spec
from loadgate.plans import audit, export, gate, revalidation, specs, uploads, withdrawal
from loadgate.plans.load import REJECT_COLUMNS, REJECT_STAMP, count_rows_by_reason
from loadgate.plans.movies import compute_control_totals, build_delivery_load
from loadgate.settings import TABLES
from loadgate.sources.location import Location
from loadgate.sources.scratch import scratch_path, snapshot
from loadgate.sources.tables import (
    create_empty_warehouse,
    read_table,
    create_sandbox_warehouse,
)
from loadgate.sources.uploads import UploadTable
from loadgate.spec import LENIENT

SPEC_DATASETS = ("customer", "events", "lineitem")
FAULTY_FEED = "neogua_boxoffice"
FAULTY_SINCE = datetime(2025, 4, 19, tzinfo=UTC)


def ingest_from_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest three additional datasets from their YAML specs and return row counts by reason."""
    warehouse = create_empty_warehouse(spark)
    count_dfs = []
    for name in SPEC_DATASETS:
        spec = specs.resolve_source_path(
            load_packaged_spec(name), Location(spark, data_dir)
        )
        specs.ingest_dataset(spec, warehouse)
        reason_counts = count_rows_by_reason(warehouse, spec.targets)
        count_dfs.append(reason_counts.select(lit(name).alias("dataset"), "*"))
    return reduce(DataFrame.union, count_dfs)


def file_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files that pass the quality gate under their feed's profile; return per-file results."""
    deliveries, feeds = (
        read_table(spark, data_dir, name) for name in ("raw_movies", "feeds")
    )
    return gate.ingest_with_quality_gate(
        deliveries, feeds, create_empty_warehouse(spark)
    )


def csv_ragged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return uploaded records with too few or too many cells."""
    upload_table = UploadTable(read_table(spark, data_dir, "movie_files"))
    return uploads.quarantine_ragged(upload_table, create_empty_warehouse(spark))


def withdraw_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all deliveries, roll back one feed's faulty ones and return the outcome per film."""
    warehouse = create_empty_warehouse(spark)
    withdrawal.load_with_lineage(read_table(spark, data_dir, "raw_movies"), warehouse)
    films_before = warehouse.read(withdrawal.CURRENT_FILMS)
    withdrawn_counts = withdrawal.roll_back_feed(FAULTY_FEED, FAULTY_SINCE, warehouse)
    return withdrawal.classify_rollback_effects(
        films_before, withdrawn_counts, warehouse
    )


def revalidate_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move staged rows that fail strict validation to rejects; return retained and moved rows."""
    warehouse = create_sandbox_warehouse(spark, data_dir, {TABLES.staging: None})
    revalidation.revalidate(warehouse)
    return revalidation.read_revalidated_rows(warehouse)


def export_reject_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deliveries that fail strict validation to a CSV reject log and read it back."""
    log_dir = scratch_path(spark, "reject-log")
    export.log_bad_deliveries(read_table(spark, data_dir, "raw_movies"), log_dir)
    return export.read_reject_log(spark, log_dir)


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the staging table to a new directory and read it back."""
    warehouse = create_sandbox_warehouse(spark, data_dir, {TABLES.staging: None})
    export_dir = scratch_path(spark, "export")
    export.export_staging(warehouse, export_dir)
    return export.read_export(spark, export_dir, warehouse.read(TABLES.staging).schema)


def append_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid deliveries to the existing staging table and return the full table."""
    warehouse = create_sandbox_warehouse(spark, data_dir, {TABLES.staging: None})
    with warehouse.change() as txn:
        build_delivery_load(read_table(spark, data_dir, "raw_movies")).append_one(
            txn, TABLES.staging
        )
    return warehouse.read(TABLES.staging)


def append_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append invalid deliveries to the existing reject table and return all its records."""
    warehouse = create_sandbox_warehouse(
        spark, data_dir, {TABLES.rejects: REJECT_STAMP}
    )
    with warehouse.change() as txn:
        build_delivery_load(read_table(spark, data_dir, "raw_movies")).append_one(
            txn, TABLES.rejects
        )
    return warehouse.read(TABLES.rejects).select(*REJECT_COLUMNS)


def _build_audit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    reject_log = read_table(spark, data_dir, "reject_log").withColumnsRenamed(
        export.LOG_HEADER
    )
    warehouse = create_empty_warehouse(spark)
    with warehouse.change() as txn:
        audit.append_audit(txn, audit.wrap_log_rows(reject_log))
    return warehouse.read(TABLES.audit)


def append_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the logged rejects to a new audit table and return its records."""
    return _build_audit_table(spark, data_dir).select(*REJECT_COLUMNS)


def audit_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count audit rows, distinct IDs and non-null load timestamps per source file."""
    audit_df = _build_audit_table(spark, data_dir)
    return audit_df.groupBy("source_file").agg(
        count("*").alias("row_count"),
        count_distinct(audit.AUDIT_STAMP.id_column).alias("distinct_ids"),
        count(audit.AUDIT_STAMP.time_column).alias("timed_rows"),
    )


def append_audit_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the pending reject batches to a new audit table and return each entry's outcome."""
    entries = read_table(spark, data_dir, "pending_rejects")
    return audit.audit_batches(entries, create_empty_warehouse(spark)).entries
