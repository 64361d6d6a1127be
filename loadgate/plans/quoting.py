"""Quarantine CSV records with malformed quoting.

The loads parse these records without error, even though a missing or extra quote shifts cells or
merges subsequent lines into the record.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat,
    get,
    isnotnull,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    transform,
    when,
)

from loadgate.sources.csv_files import read_records, source_name
from loadgate.sources.store import Store

logger = logging.getLogger(__name__)

_UNCLOSED_CELL_PATTERN = r'"(?:[^"]++|"")*+'
_VALID_CELL_PATTERN = rf'(?:{_UNCLOSED_CELL_PATTERN}"|[^",]*+)'
_VALID_RECORD_PATTERN = (
    rf"\A{_VALID_CELL_PATTERN}(?:,{_VALID_CELL_PATTERN})*+[\r\n]*+\z"
)
_NEXT_CELL_PATTERN = rf"\G,((?:{_UNCLOSED_CELL_PATTERN})?+[^,\r\n]*+)"


def _quoting_error(cell: Column) -> Column:
    """Return the quoting error type for a raw cell, or null if the cell is valid."""
    return (
        when(cell.rlike(rf"\A{_VALID_CELL_PATTERN}\z"), None)
        .when(~cell.startswith('"'), "stray_quote")
        .when(cell.rlike(rf"\A{_UNCLOSED_CELL_PATTERN}\z"), "unclosed")
        .otherwise("text_after_quote")
    )


def broken_quotes(records: DataFrame) -> DataFrame:
    """Return records with malformed quoting, including headers, and the first error in each."""
    raw_cells = regexp_extract_all(
        concat(lit(","), "written"), lit(_NEXT_CELL_PATTERN), 1
    )
    malformed_df = records.where(~col("written").rlike(_VALID_RECORD_PATTERN))
    cell_no = array_position(transform("faults", isnotnull), True).cast("int")
    line_breaks = regexp_count(array_join("cells", ","), lit(r"\r\n|\r|\n"))
    return malformed_df.withColumn(
        "faults", transform(raw_cells, _quoting_error)
    ).select(
        source_name().alias("source_file"),
        "record_no",
        cell_no.alias("cell_no"),
        get("faults", cell_no - 1).alias("fault"),
        size("cells").alias("found_cells"),
        line_breaks.cast("bigint").alias("line_breaks"),
        "written",
    )


def quarantine_malformed_quotes(
    path: str, store: Store, table: str = "broken_quotes"
) -> DataFrame:
    """Quarantine the raw text of malformed CSV records at a path and return their locations."""
    with store.change() as txn:
        records = read_records(store.spark, path, as_written=True)
        write_result = txn.append(table, broken_quotes(records))
    logger.info(
        "set %d records with broken quoting aside in %s", write_result.count, table
    )
    return write_result.rows.drop("written")
