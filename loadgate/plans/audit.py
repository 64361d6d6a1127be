"""Store complete rejected records as JSON in the audit table, without revalidating them."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    json_object_keys,
    lit,
    map_contains_key,
    raise_error,
    when,
)

from loadgate.functions import json_text
from loadgate.functions.csv_text import get_cell_by_name, record_json
from loadgate.functions.reasons import UNKNOWN_ERROR
from loadgate.functions.text import or_empty
from loadgate.operators.joins import lookup
from loadgate.operators.validation import raw_record
from loadgate.plans.load import REJECT_COLUMNS
from loadgate.plans.reject_logs import RejectLogs
from loadgate.settings import TABLES, Settings
from loadgate.sources.csv_files import drop_header_records, read_records, source_name
from loadgate.sources.scratch import snapshot
from loadgate.sources.store import Appender, StampColumns, Store, WriteResult

logger = logging.getLogger(__name__)

AUDIT_STAMP = StampColumns("audit_id", "rejected_at")

# Default values for audit fields that are absent from the input.
DEFAULTS = {"source_file": None, "raw_record": "{}", "error_reason": UNKNOWN_ERROR}


def with_defaults(df: DataFrame) -> DataFrame:
    """Add missing audit columns with their defaults. Existing null and empty values are kept."""
    missing_cols = (name for name in DEFAULTS if name not in df.columns)
    return df.withColumns(
        {name: lit(DEFAULTS[name]).cast("string") for name in missing_cols}
    )


def append_audit(
    txn: Appender, records_df: DataFrame, table: str = TABLES.audit
) -> WriteResult:
    """Append rejects with an ID and load timestamp. A null reason fails the whole transaction."""
    reason = coalesce(
        "error_reason", raise_error("an audit record's error_reason is null")
    )
    audit_df = with_defaults(records_df).withColumn("error_reason", reason)
    return txn.append(table, audit_df, AUDIT_STAMP)


def wrap_log_rows(log_df: DataFrame) -> DataFrame:
    """Convert reject log rows to audit records, using each full log row as the payload."""
    payload = raw_record(log_df, log_df.columns)
    audit_df = log_df.select(or_empty("source_file"), payload, or_empty("error_reason"))
    return audit_df.toDF(*REJECT_COLUMNS)


def wrap_log_records(records_df: DataFrame) -> DataFrame:
    """Convert CSV reject log records with arbitrary headers to audit records.

    If a log has no ``source_file`` column, the log file itself is used as the source. If it has no
    ``error_reason`` column, the reasons are empty.
    """
    header, cells = col("header"), col("cells")
    logged_source = or_empty(get_cell_by_name(header, cells, "source_file"))
    source = when(array_contains(header, "source_file"), logged_source).otherwise(
        source_name()
    )
    reason = or_empty(get_cell_by_name(header, cells, "error_reason"))
    audit_df = drop_header_records(records_df).select(
        source, record_json(header, cells), reason
    )
    return audit_df.toDF(*REJECT_COLUMNS)


def audit_reject_log(
    paths: str | list[str], store: Store, table: str = TABLES.audit, label: str = ""
) -> WriteResult:
    """Atomically append all rows of a CSV reject log to the audit table."""
    with store.change(label) as txn:
        result = append_audit(
            txn, wrap_log_records(read_records(store.spark, paths)), table
        )
    logger.info(
        "read %d rows from %s and inserted them all into %s", result.count, paths, table
    )
    return result


def audit_configured_log(spark: SparkSession, settings_path: str) -> int:
    """Audit the reject logs configured in a settings file and return the number of rows appended.

    Idempotent for logs written by a load. Any other file is appended again on every run.
    """
    settings = Settings.read(spark, settings_path)
    store = settings.open_store(spark)
    table = settings.tables.audit
    logs = RejectLogs(spark, settings.paths.require("rejected_csv"))
    paths_by_label = {
        audit_label(run_name): logs.path_of(run_name) for run_name in logs.runs()
    }
    if other_paths := logs.other_paths():
        paths_by_label[""] = other_paths
    return sum(
        audit_reject_log(paths, store, table, label).count
        for label, paths in paths_by_label.items()
        if not store.is_done(label)
    )


def audit_label(run_name: str) -> str:
    """Return the label of the transaction that audits a run's reject log."""
    return f"audit of {run_name}"


@dataclass(frozen=True)
class BatchReport:
    """Every entry with its stored values, and the failed batches with invalid entry counts."""

    entries: DataFrame
    failed_batches: DataFrame


def parse_entries(entries_df: DataFrame) -> DataFrame:
    """Parse each entry's ``reject_json`` into an audit record, using defaults for missing keys.

    All three fields are null if the entry is not a JSON object.
    """
    reject_json = col("reject_json")
    parsed = col("parsed")
    json_values = {name: json_text.get_member(parsed, name) for name in REJECT_COLUMNS}
    json_values["raw_record"] = coalesce(
        json_text.get_member_json(reject_json, "raw_record"),
        json_values["raw_record"],
        lit("null"),
    )

    def get_or_default(name: str) -> Column:
        has_key = map_contains_key(parsed, name)
        return (
            when(has_key, json_values[name])
            .when(~has_key, lit(DEFAULTS[name]))
            .alias(name)
        )

    parsed_df = entries_df.withColumn("parsed", json_text.parse_object(reject_json))
    return parsed_df.select(
        "entry_id", "batch_id", *map(get_or_default, REJECT_COLUMNS)
    )


def audit_batches(
    entries_df: DataFrame, store: Store, table: str = TABLES.audit
) -> BatchReport:
    """Append batches of JSON reject records, each batch atomically.

    Defaults apply only to missing keys. A batch fails if any of its entries has a null reason or
    is not a complete JSON object. All valid batches are stored in a single write.
    """
    parsed_df = snapshot(parse_entries(entries_df)).rows
    invalid_df = parsed_df.where(col("error_reason").isNull())
    failed_batches = snapshot(
        invalid_df.groupBy("batch_id").agg(count("*").alias("bad_entries"))
    )
    with store.change() as txn:
        result = append_audit(
            txn, lookup(parsed_df, failed_batches, ["batch_id"], "left_anti"), table
        )
    logger.info(
        "inserted %d rows into %s; refused %d batches",
        result.count,
        table,
        failed_batches.count,
    )

    key_count = array_size(array_distinct(json_object_keys("raw_record"))).alias(
        "payload_keys"
    )
    id_cols = ["entry_id", "batch_id"]
    accepted_df = result.rows.select(
        *id_cols, lit(True).alias("is_stored"), *REJECT_COLUMNS, key_count
    )
    failed_df = lookup(
        parsed_df.select(*id_cols), failed_batches, ["batch_id"], "left_semi"
    )
    failed_df = failed_df.withColumn("is_stored", lit(False))
    return BatchReport(
        accepted_df.unionByName(failed_df, allowMissingColumns=True),
        failed_batches.rows,
    )
