"""Load deliveries with lineage columns and use them to roll back a feed's faulty deliveries."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from loadgate.datasets.movies import (
    CAPTURE_ORDER,
    FILM_KEY,
    FILM_DETAIL_COLUMNS,
    latest_record,
)
from loadgate.operators.joins import lookup
from loadgate.plans.load import LoadReport
from loadgate.plans.movies import build_delivery_load
from loadgate.settings import TABLES, Tables
from loadgate.sources.scratch import snapshot
from loadgate.sources.store import normalise_column_names
from loadgate.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

CURRENT_FILMS = "current_films"

_LINEAGE_COLUMNS = ["feed", "arrived_at"]


def _get_latest_records(df: DataFrame) -> DataFrame:
    latest_df = df.groupBy(*FILM_KEY).agg(
        latest_record(*FILM_DETAIL_COLUMNS, *CAPTURE_ORDER).alias("last")
    )
    return latest_df.select(*FILM_KEY, "last.*")


def load_with_lineage(
    deliveries: DataFrame, warehouse: Warehouse, tables: Tables = TABLES
) -> LoadReport:
    """Run a strict load with lineage and upsert each film's latest record into the film table."""
    with warehouse.change() as txn:
        load = build_delivery_load(
            deliveries, tables, trace=(*_LINEAGE_COLUMNS, *CAPTURE_ORDER)
        )
        report = load.append_to(txn)
        records = normalise_column_names(report.clean.rows, *FILM_KEY)
        if txn.parts_of(CURRENT_FILMS):
            records = records.unionByName(
                txn.read(CURRENT_FILMS), allowMissingColumns=True
            )
        txn.replace(CURRENT_FILMS, _get_latest_records(records))
    logger.info("%s", report)
    return report


def roll_back_feed(
    feed: str, since: datetime, warehouse: Warehouse, tables: Tables = TABLES
) -> DataFrame:
    """Roll back a feed's deliveries that arrived at or after ``since``.

    Updates the staging, reject and film tables in one idempotent commit. Only affected films are
    recomputed from staging. Returns those films with their ``withdrawn_rows`` counts.
    """
    is_withdrawn = (col("feed") == feed) & (col("arrived_at") >= lit(since))
    with warehouse.change() as txn:
        withdrawn_df = normalise_column_names(
            txn.read(tables.staging), *FILM_KEY
        ).where(is_withdrawn)
        withdrawn_counts = snapshot(
            withdrawn_df.groupBy(*FILM_KEY).agg(count("*").alias("withdrawn_rows"))
        )
        for table in (tables.staging, tables.rejects):
            delete_keys = (
                txn.read(table).where(is_withdrawn).select(*_LINEAGE_COLUMNS).distinct()
            )
            txn.remove(table, snapshot(delete_keys))
        if withdrawn_counts.count:
            affected_films = withdrawn_counts.bounding(
                withdrawn_counts.rows.select(*FILM_KEY)
            )
            staged_with_lineage = normalise_column_names(
                txn.read(tables.staging), *FILM_KEY
            ).dropna(subset=_LINEAGE_COLUMNS)
            txn.remove(CURRENT_FILMS, affected_films)
            txn.append(
                CURRENT_FILMS,
                _get_latest_records(
                    lookup(staged_with_lineage, affected_films, FILM_KEY, "left_semi")
                ),
            )
    logger.info(
        "withdrew what %s delivered since %s, from %d films",
        feed,
        since,
        withdrawn_counts.count,
    )
    return withdrawn_counts.rows


def classify_rollback_effects(
    films_before: DataFrame,
    withdrawn_counts: DataFrame,
    warehouse: Warehouse,
    tables: Tables = TABLES,
) -> DataFrame:
    """Classify each film as ``removed``, ``reverted`` or ``kept`` after a rollback."""
    staged_df = normalise_column_names(warehouse.read(tables.staging), *FILM_KEY)
    outcome = (
        when(col("record_id").isNull(), "removed")
        .when(col("record_id") != col("earlier_id"), "reverted")
        .otherwise("kept")
    )
    value_cols = ["record_id", "rating", "votes", "revenue_millions"]
    count_cols = (
        zeroifnull(name).alias(name) for name in ("staged_rows", "withdrawn_rows")
    )
    return (
        films_before.select(*FILM_KEY, col("record_id").alias("earlier_id"))
        .join(warehouse.read(CURRENT_FILMS), FILM_KEY, "left")
        .join(
            staged_df.groupBy(*FILM_KEY).agg(count("*").alias("staged_rows")),
            FILM_KEY,
            "left",
        )
        .join(withdrawn_counts, FILM_KEY, "left")
        .select(*FILM_KEY, outcome.alias("outcome"), *value_cols, *count_cols)
    )
