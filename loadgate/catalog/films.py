"""Deduplicate the staging table, build the film catalogue from it, and upsert deliveries."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from loadgate.datasets.movies import (
    CAPTURE_ORDER,
    COLUMNS,
    FILM_KEY,
    FILM_DETAIL_COLUMNS,
    latest_record,
)
from loadgate.functions.text import column
from loadgate.plans.movies import build_delivery_load
from loadgate.settings import TABLES, Tables
from loadgate.sources.store import normalise_column_names
from loadgate.sources.tables import read_table
from loadgate.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

CATALOG_TABLE = "film_catalog"


def remove_exact_duplicates(warehouse: Warehouse, table: str = TABLES.staging) -> int:
    """Deduplicate the table on the twelve movie columns and return the number of rows removed.

    ``copies`` records how many rows each remaining row represents. Lineage columns keep their
    value if all duplicates agree and are set to null otherwise, so replacing an upload or rolling
    back a feed cannot delete a row that another source also delivered. The existing data stays
    live until the rewrite commits, so an interrupted run loses nothing.
    """

    def common_value_or_null(name: str) -> Column:
        value = struct(column(name))
        return when(F.min(value) == F.max(value), F.min(column(name))).alias(name)

    with warehouse.change() as txn:
        staged = normalise_column_names(warehouse.read(table), *COLUMNS)
        rows_before = warehouse.count(table)
        previous_copies = col("copies") if "copies" in staged.columns else lit(None)
        copies = F.sum(coalesce(previous_copies, lit(1))).alias("copies")
        lineage_aggs = map(
            common_value_or_null, staged.drop(*COLUMNS, "copies").columns
        )
        deduplicated = txn.replace(
            table, staged.groupBy(*COLUMNS).agg(*lineage_aggs, copies)
        )
    logger.info(
        "removed %d of %d rows from %s",
        rows_before - deduplicated.count,
        rows_before,
        table,
    )
    return rows_before - deduplicated.count


def deduplicate_films(staged: DataFrame) -> DataFrame:
    """Return the row with the most votes per film, with the film's row count as ``staged_rows``.

    Ties are broken by the remaining columns in ascending order, nulls last. Using an aggregation
    lets Spark reduce skewed keys before the shuffle.
    """
    sort_cols = [
        -col("votes").cast("bigint"),
        *(col(n) for n in FILM_DETAIL_COLUMNS if n != "votes"),
    ]
    sort_key = struct(
        *(key for value in sort_cols for key in (value.isNull(), value)), "votes"
    )
    return (
        staged.dropna(subset=FILM_KEY)
        .groupBy(*FILM_KEY)
        .agg(F.min(sort_key).alias("best"), count("*").alias("staged_rows"))
        .select(*FILM_KEY, "best.*", "staged_rows")
        .select(*COLUMNS, "staged_rows")
    )


def build_catalog(
    staged: DataFrame, warehouse: Warehouse, table: str = CATALOG_TABLE
) -> DataFrame:
    """Rebuild the catalogue table from the staged rows and return it."""
    with warehouse.change() as txn:
        return txn.replace(table, deduplicate_films(staged)).rows


def read_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalogue from ``data_dir``, falling back to the deduplicated staging table."""
    warehouse = Warehouse(spark, data_dir)
    if warehouse.has(CATALOG_TABLE):
        return warehouse.read(CATALOG_TABLE)
    return deduplicate_films(read_table(spark, data_dir, TABLES.staging))


def _with_lineage_columns(catalog: DataFrame) -> DataFrame:
    """Add default lineage columns if the catalogue has not been through a merge yet."""
    if "outcome" in catalog.columns:
        return catalog
    return catalog.withColumns(
        {
            "captured_at": lit(None).cast("timestamp"),
            "record_id": lit(None).cast("bigint"),
            "outcome": lit("kept"),
        }
    )


def _capture_order(row: Column) -> Column:
    return struct(*(row[name].alias(name) for name in CAPTURE_ORDER))


def _upsert_records(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    value_cols = [*FILM_DETAIL_COLUMNS, *CAPTURE_ORDER]
    existing = _with_lineage_columns(catalog).select(
        *FILM_KEY, struct(*value_cols, "outcome").alias("old")
    )
    latest = updates.groupBy(*FILM_KEY).agg(latest_record(*value_cols).alias("new"))

    old, new = col("old"), col("new")
    row = (
        when(old.isNull(), new.withField("outcome", lit("inserted")))
        .when(
            _capture_order(new) > _capture_order(old),
            new.withField("outcome", lit("updated")),
        )
        .otherwise(old)
    )
    merged = (
        existing.join(latest, FILM_KEY, "full")
        .withColumn("row", row)
        .select(*FILM_KEY, "row.*")
    )
    return merged.select(*COLUMNS, "outcome", "record_id", "captured_at")


def merge_deliveries(
    deliveries: DataFrame,
    warehouse: Warehouse,
    table: str = CATALOG_TABLE,
    rejects: str = TABLES.rejects,
) -> DataFrame:
    """Upsert the latest valid record for each film and return the catalogue.

    Invalid rows are written to the reject table in the same commit. Each row tracks its source
    record, so merging the same or older deliveries again leaves the catalogue unchanged.
    ``outcome`` holds the row's last change (``inserted`` or ``updated``), or ``kept`` if none.
    """
    load = build_delivery_load(deliveries, Tables(rejects=rejects))
    with warehouse.change() as txn:
        rejected = load.append_one(txn, rejects)
        merged = _upsert_records(
            warehouse.read(table), load.judged.clean(*CAPTURE_ORDER)
        )
        catalog = txn.replace(table, merged)
    logger.info(
        "%s holds %d films; rejected %d rows", table, catalog.count, rejected.count
    )
    return catalog.rows
