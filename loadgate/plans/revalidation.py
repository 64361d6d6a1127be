"""Revalidate staged rows against the strict rules, regardless of which load wrote them."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from loadgate.datasets.movies import (
    COLUMNS,
    HEADERS,
    STRICT_MOVIES,
    validate_deliveries,
)
from loadgate.functions.json_text import to_json_object
from loadgate.operators.validation import CLEAN, REJECT
from loadgate.plans.load import REJECT_COLUMNS, REJECT_STAMP
from loadgate.rejects.payloads import unpack_payloads
from loadgate.settings import TABLES, Tables
from loadgate.sources.store import Route, normalise_column_names
from loadgate.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def revalidate(warehouse: Warehouse, tables: Tables = TABLES) -> int:
    """Move invalid staged rows to the reject table in one commit and return the number moved.

    Valid rows are unchanged. Reject payloads serialise each value at full precision.
    An initial scan of the validated columns avoids rewriting the table if all rows pass.
    """
    moved_count = 0
    checked_count = warehouse.count(tables.staging)
    with warehouse.change() as txn:
        staged_df = normalise_column_names(txn.read(tables.staging), *COLUMNS)
        validation = validate_deliveries(staged_df)
        if not validation.rejected().isEmpty():
            payload = to_json_object(
                {HEADERS[name]: col(name).cast("string") for name in COLUMNS}
            )
            reject_exprs = zip(
                REJECT_COLUMNS, (lit(tables.staging), payload, validation.error_reason)
            )
            routes = {
                tables.rejects: Route(
                    ~validation.is_valid, dict(reject_exprs), REJECT_STAMP
                ),
                tables.staging: Route.everything(staged_df),
            }
            txn.clear(tables.staging)
            moved_count = txn.append_routed(validation.rows, routes)[
                tables.rejects
            ].count
    logger.info(
        "checked %d rows of %s and moved %d", checked_count, tables.staging, moved_count
    )
    return moved_count


def read_revalidated_rows(warehouse: Warehouse, tables: Tables = TABLES) -> DataFrame:
    """Return the staged rows plus the rows moved to rejects, rebuilt from their payloads."""
    staged_df = normalise_column_names(warehouse.read(tables.staging), *COLUMNS)
    valid_df = staged_df.select(
        lit(CLEAN).alias("target"), lit("").alias("error_reason"), *COLUMNS
    )
    if not warehouse.has(tables.rejects):
        return valid_df
    rejected_df = warehouse.read(tables.rejects).where(
        col("source_file") == tables.staging
    )
    unpacked_df = unpack_payloads(rejected_df, "error_reason")
    typed_cols = (
        col(field.name).cast(field.stored_as) for field in STRICT_MOVIES.columns
    )
    return valid_df.union(unpacked_df.select(lit(REJECT), "error_reason", *typed_cols))
