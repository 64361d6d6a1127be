"""Human-readable CSV exports of the clean dataset and each run's reject log."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from loadgate.datasets import movies
from loadgate.settings import TABLES
from loadgate.sources.csv_files import export_csv, read_csv, write_csv
from loadgate.sources.store import Store, normalise_column_names

logger = logging.getLogger(__name__)

# Maps each reject log column to its name in the CSV header.
LOG_HEADER = {
    "source_file": "source_file",
    "rank_num": "rank",
    "title": "title",
    "release_year": "year",
    "rating": "rating",
    "votes": "votes",
    "error_reason": "error_reason",
}


def export_staging(
    store: Store,
    export_dir: str,
    table: str = TABLES.staging,
    single_file: bool = False,
) -> int:
    """Overwrite ``export_dir`` with a full export of the staging table's twelve movie columns.

    Returns the number of rows read from the table.
    """
    staging_df = normalise_column_names(store.read(table), *movies.COLUMNS)
    row_count = export_csv(staging_df.select(*movies.COLUMNS), export_dir, single_file)
    logger.info("exported %s to %s", table, export_dir)
    return row_count


def read_export(spark: SparkSession, export_dir: str, schema: StructType) -> DataFrame:
    """Read an export and cast its columns to ``schema``. Empty strings are read as null."""
    raw_df = read_csv(spark, export_dir, header=schema.names)
    return raw_df.select(*(col(field.name).cast(field.dataType) for field in schema))


def write_reject_log(rejects_df: DataFrame, log_dir: str) -> None:
    """Write rejected rows with their source file and error reason to a new log directory."""
    write_csv(rejects_df.select(*LOG_HEADER).toDF(*LOG_HEADER.values()), log_dir)
    logger.info("wrote the reject log %s", log_dir)


def log_bad_deliveries(deliveries_df: DataFrame, log_dir: str) -> None:
    """Write a reject log of the deliveries that fail strict validation, preserving raw values."""
    write_reject_log(
        movies.validate_deliveries(deliveries_df).rejected(
            "source_file", *movies.COLUMNS
        ),
        log_dir,
    )


def read_reject_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read a reject log using the staging column names. Empty cells are read as empty strings."""
    header = list(LOG_HEADER.values())
    log_df = read_csv(spark, log_dir, header=header, empty_as_null=False)
    return log_df.select(*header).toDF(*LOG_HEADER)
