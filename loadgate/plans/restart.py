"""Load named batches, resuming after the last committed batch on restart."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from loadgate.plans.load import LoadReport, count_target_rows
from loadgate.plans.movies import build_delivery_load, votes_sum
from loadgate.settings import TABLES, Tables
from loadgate.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

LINEAGE_COLUMNS = ("load_batch", "source_file")


def _log_progress(batch: str, table: str) -> None:
    logger.info("batch %s: wrote its rows for %s", batch, table)


def load_batches(
    batches: Mapping[str, DataFrame],
    warehouse: Warehouse,
    tables: Tables = TABLES,
    on_write: Callable[[str, str], None] = _log_progress,
) -> dict[str, LoadReport]:
    """Load delivery batches with strict validation, skipping those already committed.

    Each batch writes its valid rows and then its rejects, calling ``on_write`` after each write.
    Both become visible in the same commit that marks the batch complete, so an interrupted
    batch can be retried without any cleanup.
    """
    reports = {}
    for batch_name, deliveries in batches.items():
        commit_label = f"batch {batch_name} of {tables.staging}"
        if warehouse.is_done(commit_label):
            logger.info("batch %s: finished earlier", batch_name)
            continue
        load = build_delivery_load(
            deliveries.withColumn("load_batch", lit(batch_name)),
            tables,
            trace=LINEAGE_COLUMNS,
        )
        write_results = {}
        with warehouse.change(commit_label) as txn:
            for table in (tables.staging, tables.rejects):
                write_results[table] = load.append_one(txn, table)
                on_write(batch_name, table)
        reports[batch_name] = load.report(write_results)
        logger.info("batch %s: %s", batch_name, reports[batch_name])
    return reports


def summarise_loaded_batches(
    warehouse: Warehouse, tables: Tables = TABLES
) -> DataFrame:
    """Return the stored row counts and total votes per batch and source file."""
    summary = count_target_rows(
        warehouse, tables.targets, list(LINEAGE_COLUMNS), votes_sum()
    )
    return summary.where(col("load_batch").isNotNull())
