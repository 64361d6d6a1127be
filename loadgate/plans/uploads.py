"""Ingest uploaded CSV files with varying headers, column orders and line endings."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lit, size, struct, to_json, when

from loadgate.functions.csv_text import extra_cells
from loadgate.operators.validation import keep
from loadgate.plans.load import Load, LoadReport, count_target_rows
from loadgate.plans.movies import votes_sum
from loadgate.sources.csv_files import SOURCE_COLUMN
from loadgate.sources.scratch import measure_size, snapshot
from loadgate.sources.store import Store
from loadgate.sources.uploads import Uploads
from loadgate.sources.warehouse import Warehouse
from loadgate.spec import DatasetSpec, Targets

logger = logging.getLogger(__name__)

NEW = "new"
LOADED = "loaded"
REPLACED = "replaced"
DUPLICATE = "duplicate"
FAILED = "failed"

_COUNT_COLUMNS = ["rows_inserted", "rows_rejected"]


def build_upload_load(records: DataFrame, spec: DatasetSpec) -> Load:
    """Build a load for uploaded records, with ``file_id`` as the lineage column."""
    source_df = records.withColumnRenamed("source_file", SOURCE_COLUMN)
    return Load.of_csv_records(source_df, spec, col(SOURCE_COLUMN), trace=("file_id",))


def ingest_uploads(uploads: Uploads, spec: DatasetSpec, store: Store) -> LoadReport:
    """Load all records from all uploads without deduplicating."""
    return build_upload_load(uploads.records(), spec).run(store)


def summarise_loaded_uploads(
    uploads: Uploads, store: Store, targets: Targets
) -> DataFrame:
    """Return the stored row counts and total votes per upload, including uploads with no rows."""
    counts = count_target_rows(store, targets, ["file_id"], votes_sum())
    summary = uploads.files.join(counts, "file_id", "left").fillna(0)
    rows_read = (col("rows_inserted") + col("rows_rejected")).alias("rows_read")
    return summary.select(
        "file_id", "source_file", rows_read, *_COUNT_COLUMNS, "votes_sum"
    )


def quarantine_ragged(
    uploads: Uploads, store: Store, table: str = "ragged_records"
) -> DataFrame:
    """Quarantine and return records whose cell count does not match their header."""
    header, cells = col("header"), col("cells")
    surplus_text = array_join(extra_cells(header, cells), "|")
    ragged_df = keep(uploads.records(), size(cells) != size(header)).select(
        "file_id",
        "source_file",
        "record_no",
        size(header).alias("expected_cells"),
        size(cells).alias("found_cells"),
        when(size(cells) > size(header), surplus_text).alias("surplus_text"),
        to_json(header).alias("header"),
        to_json(cells).alias("cells"),
    )
    with store.change() as txn:
        write_result = txn.append(table, ragged_df)
    logger.info("set %d ragged records aside in %s", write_result.count, table)
    return write_result.rows.drop("source_file", "header", "cells")


def registry_table_name(targets: Targets) -> str:
    """Return the name of the table that tracks uploads processed by incremental loads."""
    return f"{targets.staging}_uploads"


def ingest_new_uploads(
    uploads: Uploads, spec: DatasetSpec, warehouse: Warehouse
) -> LoadReport | None:
    """Incrementally load new uploads; return None if an existing registry already lists them all.

    Uploads are ordered by arrival. Exact duplicates of an earlier upload are skipped. Of the rest,
    only the latest per file name keeps its rows in the staging and reject tables. Statuses are
    recomputed over the whole registry, so the result is the same however uploads are batched.
    """
    registry_table = registry_table_name(spec.targets)
    with warehouse.change() as txn:
        is_first_run = not warehouse.has(registry_table)
        empty_registry = uploads.files.limit(0).withColumns(
            {"digest": lit(""), "status": lit(NEW)}
        )
        registry = empty_registry if is_first_run else warehouse.read(registry_table)
        unregistered_files = snapshot(
            uploads.files.drop("source_file").join(registry, "file_id", "anti")
        )
        if not (unregistered_files.count or is_first_run):
            logger.info("no new uploads")
            return None

        new_files = uploads.digests(unregistered_files).withColumn("status", lit(NEW))
        all_files = snapshot(registry.select(*new_files.columns).union(new_files))
        updated_registry = txn.replace(
            registry_table, _with_status(all_files.rows)
        ).rows
        was_loaded = col("previous_status") == LOADED
        is_loaded = col("status") == LOADED

        superseded_ids = measure_size(
            updated_registry.where(was_loaded & ~is_loaded).select("file_id")
        )
        txn.remove(spec.targets.staging, superseded_ids)
        txn.remove(spec.targets.rejects, superseded_ids)
        files_to_load = all_files.bounding(
            updated_registry.where(is_loaded & ~was_loaded)
        )
        report = build_upload_load(uploads.records(files_to_load), spec).append_to(txn)
    logger.info("%d new uploads; %s", unregistered_files.count, report)
    return report


def get_upload_statuses(warehouse: Warehouse, targets: Targets) -> DataFrame:
    """Return every registered upload with its status and stored row counts."""
    registry = warehouse.read(registry_table_name(targets)).select(
        "file_id", "source_file", "status"
    )
    counts = count_target_rows(warehouse, targets, ["file_id"])
    return registry.join(counts, "file_id", "left").fillna(0)


def _with_status(files: DataFrame) -> DataFrame:
    """Assign upload statuses, aggregating and joining back by ID to avoid skew from duplicates."""
    arrival_order = struct("arrived_at", "file_id", "source_file")
    original_files = (
        files.where(col("digest").isNotNull())
        .groupBy("digest")
        .agg(F.min(arrival_order).alias("first"))
        .select("first.*")
    )
    current_files = original_files.groupBy("source_file").agg(
        F.max(arrival_order)["file_id"].alias("file_id")
    )
    status = (
        when(col("digest").isNull(), FAILED)
        .when(col("is_current"), LOADED)
        .when(col("is_original"), REPLACED)
        .otherwise(DUPLICATE)
    )
    flagged_df = files.withColumnRenamed("status", "previous_status")
    for flag_name, matching_files in (
        ("is_original", original_files),
        ("is_current", current_files),
    ):
        flagged_df = flagged_df.join(
            matching_files.select("file_id", lit(True).alias(flag_name)),
            "file_id",
            "left",
        )
    return flagged_df.withColumn("status", status).drop("is_original", "is_current")
