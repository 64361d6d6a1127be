"""Load each file using its feed's rule profile, and quarantine files with too many invalid rows."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from loadgate.datasets.movies import HEADERS
from loadgate.functions.text import column
from loadgate.operators.joins import lookup
from loadgate.plans.movies import build_delivery_load
from loadgate.settings import TABLES, Tables
from loadgate.sources.scratch import SizedDataFrame, measure_size, snapshot
from loadgate.sources.store import Route, Store
from loadgate.spec import LENIENT, STRICT

logger = logging.getLogger(__name__)

FILE_KEYS = ["feed", "source_file"]


def _select_by_profile(strict: Column, lenient: Column) -> Column:
    return when(col("rule_profile") == LENIENT, lenient).otherwise(strict)


def _validate_by_profile(
    deliveries_df: DataFrame, tables: Tables
) -> tuple[DataFrame, dict[str, Route]]:
    """Validate each row by its ``rule_profile`` in one scan, and return the rows and routes."""
    strict_load = build_delivery_load(deliveries_df, tables, STRICT, tuple(FILE_KEYS))
    lenient_load = build_delivery_load(
        strict_load.judged.rows, tables, LENIENT, tuple(FILE_KEYS)
    )
    routes = {}
    is_lenient = col("rule_profile") == LENIENT
    for (table, strict_route), lenient_route in zip(
        strict_load.routes.items(), lenient_load.routes.values(), strict=True
    ):
        columns = {
            n: _select_by_profile(value, lenient_route.columns[n])
            for n, value in strict_route.columns.items()
        }
        condition = (~is_lenient & strict_route.condition) | (
            is_lenient & lenient_route.condition
        )
        routes[table] = Route(condition, columns, strict_route.stamp)
    return lenient_load.judged.rows, routes


def _evaluate_file_quality(enriched_df: DataFrame, tables: Tables) -> SizedDataFrame:
    validated_df, routes = _validate_by_profile(enriched_df, tables)
    is_rejected = routes[tables.rejects].condition
    return snapshot(
        validated_df.groupBy(*FILE_KEYS, "rule_profile", "max_reject_share")
        .agg(
            count("*").alias("rows_read"), count_if(is_rejected).alias("rows_rejected")
        )
        .withColumn("reject_share", col("rows_rejected") / col("rows_read"))
        .withColumn(
            "is_held", (col("reject_share") > col("max_reject_share")).eqNullSafe(True)
        )
        .drop("max_reject_share")
    )


def ingest_with_quality_gate(
    deliveries_df: DataFrame,
    feeds_df: DataFrame,
    store: Store,
    tables: Tables = TABLES,
    quarantine_table: str = "held_deliveries",
) -> DataFrame:
    """Load the files that pass, quarantine the rest unmodified, and return per-file results.

    A file is quarantined if its reject rate exceeds its feed's ``max_reject_share``. Unknown feeds
    use the strict profile and have no threshold. The first pass reads only the validated columns
    to evaluate each file; the second writes all three tables.
    """
    feed_settings = measure_size(
        feeds_df.select("feed", "rule_profile", "max_reject_share")
    )
    profile = _select_by_profile(lit(STRICT), lit(LENIENT))
    enriched_df = lookup(deliveries_df, feed_settings, ["feed"], "left").withColumn(
        "rule_profile", profile
    )
    file_quality = _evaluate_file_quality(enriched_df, tables)

    quarantined = measure_size(
        file_quality.rows.where("is_held").select(*FILE_KEYS, "is_held")
    )
    validated_df, routes = _validate_by_profile(
        lookup(enriched_df, quarantined, FILE_KEYS, "left"), tables
    )
    raw_cols = {name: column(HEADERS.get(name, name)) for name in deliveries_df.columns}
    with store.change() as txn:
        routes = {quarantine_table: Route(col("is_held"), raw_cols)} | routes
        results = txn.append_routed(validated_df, routes)
    logger.info(
        "held back %d of %d files in %s",
        quarantined.count,
        file_quality.count,
        quarantine_table,
    )

    insert_counts_df = (
        results[tables.staging]
        .rows.groupBy(*FILE_KEYS)
        .agg(count("*").alias("rows_inserted"))
    )
    return file_quality.rows.join(insert_counts_df, FILE_KEYS, "left").fillna(
        0, ["rows_inserted"]
    )
