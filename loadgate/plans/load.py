"""Shared load step: append valid rows to the staging table and invalid rows to the reject table."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, count, count_if, lit, when

from loadgate.functions.csv_text import filled_cells_json, record_json
from loadgate.operators.validation import CLEAN, REJECT, Validation, keep, raw_record
from loadgate.sources.csv_files import SOURCE_COLUMN, cells_by_header, source_name
from loadgate.sources.store import Appender, Route, StampColumns, Store, WriteResult
from loadgate.spec import STRICT, DatasetSpec, Targets

logger = logging.getLogger(__name__)

REJECT_STAMP = StampColumns("reject_id", "created_at")
REJECT_COLUMNS = ["source_file", "raw_record", "error_reason"]
LINE_BREAK = "Line break in a cell"


@dataclass(frozen=True)
class LoadReport:
    """The results of one load's writes to its staging and reject tables."""

    targets: Targets
    clean: WriteResult
    rejects: WriteResult

    @property
    def rows_inserted(self) -> int:
        return self.clean.count

    @property
    def rows_rejected(self) -> int:
        return self.rejects.count

    @property
    def rows_read(self) -> int:
        return self.rows_inserted + self.rows_rejected

    def __str__(self) -> str:
        return (
            f"read {self.rows_read} rows: inserted {self.rows_inserted} into "
            f"{self.targets.staging}, rejected {self.rows_rejected} into {self.targets.rejects}"
        )


@dataclass(frozen=True)
class Load:
    """Validated rows to be written to their spec's staging and reject tables.

    ``source`` and ``payload`` hold a row's origin and raw content, and are computed only for
    rejected rows. The lineage columns in ``trace`` are written to both tables.
    """

    judged: Validation
    source: Column
    payload: Column
    trace: tuple[str, ...] = ()

    @classmethod
    def of_file_rows(cls, df: DataFrame, spec: DatasetSpec) -> "Load":
        """Build a load from file rows; all columns except ``SOURCE_COLUMN`` form the payload."""
        payload_cols = [name for name in df.columns if name != SOURCE_COLUMN]
        return cls(
            Validation(df, spec),
            source_name(),
            raw_record(df, payload_cols, spec.profile),
        )

    @classmethod
    def of_csv_records(
        cls,
        records_df: DataFrame,
        spec: DatasetSpec,
        source: Column,
        trace: tuple[str, ...] = (),
    ) -> "Load":
        """Build a load from CSV records with ``SOURCE_COLUMN``, ``header`` and ``cells``.

        Missing columns are treated as blank. Payloads keep extra columns and, under the strict
        profile, any cells beyond the end of the header.
        """
        raw_cols = (col(name).alias(f"_{name}") for name in ("header", "cells"))
        spec_cols = cells_by_header({name: name for name in spec.headers})
        df = records_df.select(SOURCE_COLUMN, *trace, *raw_cols, *spec_cols)
        header = col("_header")
        cells = col("_cells")
        record_error = None
        if spec.source and not spec.source.multiline:
            record_error = when(array_join(cells, "").rlike(r"[\r\n]"), LINE_BREAK)
        payload = (record_json if spec.profile == STRICT else filled_cells_json)(
            header, cells
        )
        return cls(Validation(df, spec, record_error), source, payload, trace)

    @property
    def routes(self) -> dict[str, Route]:
        validation = self.judged
        targets = self.judged.spec.targets
        lineage_cols = {name: col(name) for name in self.trace}
        clean_cols = {name: validation.value(name) for name in validation.spec.names}
        reject_cols = dict(
            zip(REJECT_COLUMNS, (self.source, self.payload, validation.error_reason))
        )
        return {
            targets.staging: Route(validation.is_valid, clean_cols | lineage_cols),
            targets.rejects: Route(
                ~validation.is_valid, reject_cols | lineage_cols, REJECT_STAMP
            ),
        }

    def rows_for(self, table: str) -> DataFrame:
        """Return the rows that would be written to the given target table."""
        route = self.routes[table]
        columns = (value.alias(name) for name, value in route.columns.items())
        return keep(self.judged.rows, route.condition).select(*columns)

    def append_to(self, txn: Appender) -> LoadReport:
        """Append to both tables in a single pass within an existing transaction."""
        return self.report(txn.append_routed(self.judged.rows, self.routes))

    def append_one(self, txn: Appender, table: str) -> WriteResult:
        """Append only the rows routed to the given target table."""
        return txn.append(table, self.rows_for(table), self.routes[table].stamp)

    def run(self, store: Store) -> LoadReport:
        """Append to both tables atomically, or raise. Not idempotent: a rerun appends again."""
        with store.change() as txn:
            report = self.append_to(txn)
        logger.info("%s", report)
        return report

    def report(self, results: Mapping[str, WriteResult]) -> LoadReport:
        targets = self.judged.spec.targets
        return LoadReport(targets, results[targets.staging], results[targets.rejects])


def read_target_rows(store: Store, targets: Targets) -> DataFrame:
    """Union the staging and reject tables, tagged by ``target``; missing columns are null."""
    clean_df = store.read(targets.staging).withColumn("target", lit(CLEAN))
    rejects_df = store.read(targets.rejects).withColumn("target", lit(REJECT))
    reject_data_df = rejects_df.drop(REJECT_STAMP.id_column, REJECT_STAMP.time_column)
    return clean_df.unionByName(reject_data_df, allowMissingColumns=True)


def count_target_rows(
    store: Store, targets: Targets, group_cols: list[str], *totals: Column
) -> DataFrame:
    """Compute ``rows_inserted``, ``rows_rejected`` and any control totals by lineage columns."""
    is_clean = col("target") == CLEAN
    rows_inserted = count_if(is_clean).alias("rows_inserted")
    rows_rejected = count_if(~is_clean).alias("rows_rejected")
    return (
        read_target_rows(store, targets)
        .groupBy(*group_cols)
        .agg(rows_inserted, rows_rejected, *totals)
    )


def count_rows_by_reason(store: Store, targets: Targets) -> DataFrame:
    """Count rows per ``error_reason`` across both tables; clean rows have an empty reason."""
    clean_df = store.read(targets.staging).select(lit("").alias("error_reason"))
    reasons_df = clean_df.union(store.read(targets.rejects).select("error_reason"))
    return reasons_df.groupBy("error_reason").agg(count("*").alias("row_count"))
