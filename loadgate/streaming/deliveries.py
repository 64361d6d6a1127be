"""Streaming jobs for deliveries: Parquet files of raw records that land in a folder."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, window
from pyspark.sql.streaming import StreamingQuery

from loadgate.datasets.movies import (
    CAPTURE_ORDER,
    COLUMNS,
    DELIVERY_SCHEMA,
    FILM_KEY,
    FILM_DETAIL_COLUMNS,
    validate_deliveries,
)
from loadgate.plans.load import LoadReport
from loadgate.plans.movies import build_delivery_load
from loadgate.settings import TABLES, Tables
from loadgate.sources.store import WriteResult
from loadgate.sources.warehouse import Transaction, Warehouse
from loadgate.streaming.keyed_table import KeyedTable
from loadgate.streaming.runner import StreamRunner

DISTINCT_DELIVERIES = "distinct_deliveries"


def _max_count_aggregates() -> list[Column]:
    return [F.max(name).alias(name) for name in ("rows_read", "rows_rejected")]


def _latest_record_aggregates() -> list[Column]:
    return [F.max("record").alias("record"), F.sum("rows_seen").alias("rows_seen")]


_HOURLY_COUNTS = KeyedTable(
    "hourly_reject_counts", ["feed", "hour_start"], _max_count_aggregates
)
_LATEST_FILMS = KeyedTable("latest_films", FILM_KEY, _latest_record_aggregates)


def start_ingest(
    runner: StreamRunner, folder: str, tables: Tables = TABLES
) -> StreamingQuery:
    """Run the strict load on each micro-batch, keeping record id and source file for lineage."""

    def write_batch(txn: Transaction, batch_df: DataFrame) -> LoadReport:
        return build_delivery_load(
            batch_df, tables, trace=("record_id", "source_file")
        ).append_to(txn)

    return runner.start(
        tables.staging, runner.read_parquet(folder, DELIVERY_SCHEMA), write_batch
    )


def start_dropping_resent(runner: StreamRunner, folder: str) -> StreamingQuery:
    """Deduplicate records by id into ``DISTINCT_DELIVERIES``, however late duplicates arrive.

    The state store holds one entry per id. Duplicates within an Arrow batch are dropped before the
    shuffle, so a heavily duplicated id does not cause partition skew.
    """

    # Nested so that it is pickled by value and the workers do not need to import the library.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["record_id"]
            yield batch.take(pc.index_in(ids.unique(), ids))

    deliveries_df = runner.read_parquet(folder, DELIVERY_SCHEMA)
    batch_deduplicated_df = deliveries_df.mapInArrow(
        deduplicate_batches, deliveries_df.schema
    )
    deduplicated_df = batch_deduplicated_df.dropDuplicates(["record_id"])

    def write_batch(txn: Transaction, batch_df: DataFrame) -> WriteResult:
        return txn.append(DISTINCT_DELIVERIES, batch_df)

    return runner.start(DISTINCT_DELIVERIES, deduplicated_df, write_batch)


def start_reject_rates(runner: StreamRunner, folder: str) -> StreamingQuery:
    """Count rows and strict rejects per feed and capture hour.

    The state store has one entry per feed and hour; a micro-batch writes only updated windows.
    """
    validation = validate_deliveries(runner.read_parquet(folder, DELIVERY_SCHEMA))
    counts_df = (
        validation.rows.groupBy("feed", window("captured_at", "1 hour"))
        .agg(
            count("*").alias("rows_read"),
            count_if(~validation.is_valid).alias("rows_rejected"),
        )
        .select(
            "feed",
            col("window.start").alias("hour_start"),
            "rows_read",
            "rows_rejected",
        )
    )
    return runner.start(_HOURLY_COUNTS.name, counts_df, _HOURLY_COUNTS.upsert, "update")


def reject_rates(
    warehouse: Warehouse, min_rows: int = 10, alert_threshold: float = 0.5
) -> DataFrame:
    """Return hourly reject rates, flagging those above the threshold with at least ``min_rows``."""
    reject_rate = col("rows_rejected") / col("rows_read")
    is_alert = (col("rows_read") >= min_rows) & (reject_rate > alert_threshold)
    return _HOURLY_COUNTS.read(warehouse).withColumns(
        {"reject_share": reject_rate, "is_alert": is_alert}
    )


def start_latest_films(runner: StreamRunner, folder: str) -> StreamingQuery:
    """Upsert each film's latest valid record by capture order, regardless of arrival order."""
    valid_df = validate_deliveries(runner.read_parquet(folder, DELIVERY_SCHEMA)).clean(
        *CAPTURE_ORDER
    )
    record = struct(*CAPTURE_ORDER, *FILM_DETAIL_COLUMNS).alias("record")
    updates_df = valid_df.select(*FILM_KEY, record, lit(1).alias("rows_seen"))
    return runner.start(_LATEST_FILMS.name, updates_df, _LATEST_FILMS.upsert)


def latest_films(warehouse: Warehouse) -> DataFrame:
    """Return each film's latest values, source record id, capture time and valid row count."""
    films_df = _LATEST_FILMS.read(warehouse).select(*FILM_KEY, "record.*", "rows_seen")
    return films_df.select(*COLUMNS, "record_id", "captured_at", "rows_seen")
