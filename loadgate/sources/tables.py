"""Access a data folder containing ``<name>.parquet`` tables, warehouse tables, or both."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from loadgate.sources.scratch import scratch_path
from loadgate.sources.store import StampColumns, normalise_column_names
from loadgate.sources.warehouse import Warehouse

# Columns that have a different name in the documented schema, by table.
_ALIASED_COLUMNS = {"stg_movies": ["release_year"], "stg_rejects": ["reject_id"]}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    warehouse = Warehouse(spark, data_dir)
    if warehouse.has(name):
        return normalise_column_names(
            warehouse.read(name), *_ALIASED_COLUMNS.get(name, ())
        )
    return spark.read.parquet(table_path(data_dir, name))


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create a warehouse in the shared scratch folder, which is deleted on application exit."""
    return Warehouse(spark, scratch_path(spark, "warehouse"))


def create_sandbox_warehouse(
    spark: SparkSession,
    data_dir: str,
    stamps_by_table: Mapping[str, StampColumns | None],
) -> Warehouse:
    """Create a scratch warehouse seeded with a data folder's tables, given their stamp columns.

    No data is copied, and jobs run against the warehouse cannot modify the data folder.
    """
    warehouse = Warehouse(spark, data_dir).clone(scratch_path(spark, "warehouse"))
    with warehouse.change() as transaction:
        for name, stamp in stamps_by_table.items():
            if not warehouse.has(name):
                transaction.adopt(name, table_path(data_dir, name), stamp)
    return warehouse
