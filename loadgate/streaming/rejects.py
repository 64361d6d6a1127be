"""Streaming jobs for reject logs, stored rejects and their fixes."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from loadgate.functions.reasons import split_messages
from loadgate.operators.joins import lookup
from loadgate.plans.audit import append_audit, wrap_log_records
from loadgate.settings import TABLES
from loadgate.sources.csv_files import parse_micro_batch, stream_lines
from loadgate.sources.scratch import SizedDataFrame, snapshot
from loadgate.sources.store import WriteResult
from loadgate.sources.warehouse import Transaction, Warehouse
from loadgate.streaming.keyed_table import KeyedTable
from loadgate.streaming.runner import StreamRunner

PENDING_FIXES = "waiting_fixes"

_REJECT_SCHEMA = "reject_id bigint, created_at timestamp"
_FIX_SCHEMA = "reject_id bigint, fixed_at timestamp"


def _audit_total_aggregates() -> list[Column]:
    return [F.sum("audited_rows").alias("audited_rows")]


def _timely_fix_aggregates() -> list[Column]:
    first_fix_at = F.min("first_fix_at").alias("first_fix_at")
    return [F.sum("timely_fixes").alias("timely_fixes"), first_fix_at]


_AUDIT_TOTALS = KeyedTable(
    "audit_totals", ["source_file", "message"], _audit_total_aggregates
)
_TIMELY_FIXES = KeyedTable(
    "timely_fixes", ["reject_id", "created_at"], _timely_fix_aggregates
)


def start_auditing(
    runner: StreamRunner, folder: str, table: str = TABLES.audit
) -> StreamingQuery:
    """Stream CSV reject logs to the audit table. Each batch's rows and totals commit atomically."""

    def write_batch(change: Transaction, batch: DataFrame) -> WriteResult:
        audit_result = append_audit(
            change, wrap_log_records(parse_micro_batch(batch)), table
        )
        message = explode(split_messages("error_reason", default="")).alias("message")
        messages_df = audit_result.rows.select(
            "source_file", message, lit(1).alias("audited_rows")
        )
        _AUDIT_TOTALS.upsert(change, messages_df)
        return audit_result

    logs_df = stream_lines(runner.warehouse.spark, folder, runner.files_per_batch)
    return runner.start(table, logs_df, write_batch)


def audit_totals(warehouse: Warehouse) -> DataFrame:
    """Return the running count of audited rows per source file and error message."""
    return _AUDIT_TOTALS.read(warehouse)


def start_matching_fixes(
    runner: StreamRunner,
    rejects_folder: str,
    fixes_folder: str,
    deadline: timedelta = timedelta(hours=168),
) -> StreamingQuery:
    """Start a stream that joins fixes to their rejects, regardless of arrival order.

    The query is stateless. Each reject is stored once in the result table, and a fix is buffered
    only until its reject arrives. Fixes are pre-aggregated per micro-batch before any join, and
    ``lookup`` handles skew by distributing a single reject's fixes across tasks.
    """
    rejects_df = runner.read_parquet(rejects_folder, _REJECT_SCHEMA).dropna(
        subset="created_at"
    )
    fixes_df = runner.read_parquet(fixes_folder, _FIX_SCHEMA)
    events_df = rejects_df.unionByName(fixes_df, allowMissingColumns=True)
    return runner.start(
        _TIMELY_FIXES.name, events_df, partial(_upsert_timely_fixes, deadline=deadline)
    )


def _upsert_timely_fixes(
    change: Transaction, batch: DataFrame, deadline: timedelta
) -> WriteResult:
    event_counts = snapshot(
        batch.groupBy("reject_id", "created_at", "fixed_at").count()
    )
    new_rejects_df = event_counts.rows.select("reject_id", "created_at").dropna(
        subset="created_at"
    )
    new_fixes_df = event_counts.rows.select("reject_id", "fixed_at", "count").dropna(
        subset="fixed_at"
    )

    def get_reject_ids(df: DataFrame) -> SizedDataFrame:
        return event_counts.bounding(df.select("reject_id").distinct())

    def union_stored_matches(
        new_df: DataFrame, table: str, keys_df: DataFrame
    ) -> DataFrame:
        if not change.parts_of(table):
            return new_df
        stored_df = change.read(table).select(*new_df.columns)
        return new_df.union(
            lookup(stored_df, get_reject_ids(keys_df), ["reject_id"], "left_semi")
        )

    known_rejects = snapshot(
        union_stored_matches(
            new_rejects_df, _TIMELY_FIXES.name, new_fixes_df
        ).distinct()
    )
    fix_delay_micros = unix_micros("fixed_at") - unix_micros("created_at")
    timely_fixes_df = (
        lookup(
            union_stored_matches(new_fixes_df, PENDING_FIXES, new_rejects_df),
            known_rejects,
            ["reject_id"],
        )
        .where(fix_delay_micros.between(0, deadline // timedelta(microseconds=1)))
        .withColumnsRenamed({"fixed_at": "first_fix_at", "count": "timely_fixes"})
    )
    change.remove(PENDING_FIXES, get_reject_ids(new_rejects_df))
    if not (
        unmatched_fixes_df := lookup(
            new_fixes_df, known_rejects, ["reject_id"], "left_anti"
        )
    ).isEmpty():
        change.append(PENDING_FIXES, unmatched_fixes_df)
    initial_counts_df = new_rejects_df.withColumn("timely_fixes", lit(0))
    return _TIMELY_FIXES.upsert(
        change, timely_fixes_df.unionByName(initial_counts_df, allowMissingColumns=True)
    )


def get_overdue_rejects(warehouse: Warehouse) -> DataFrame:
    """Return each timestamped reject with its timely fix count, flagged ``is_overdue`` if zero."""
    return _TIMELY_FIXES.read(warehouse).withColumn(
        "is_overdue", col("timely_fixes") == 0
    )
