"""Use a Bloom filter to find films that are definitely new, without reading the staging table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct

from loadgate.datasets.movies import FILM_KEY, validate_deliveries
from loadgate.operators.bloom import build_filter, probe_filter
from loadgate.sources.warehouse import Warehouse

BLOOM_FILTER_TABLE = "staged_film_filter"


def write_staged_bloom_filter(
    staged: DataFrame, warehouse: Warehouse, table: str = BLOOM_FILTER_TABLE
) -> None:
    """Write a Bloom filter of the staged film keys, using about two bytes per film."""
    with warehouse.change() as txn:
        txn.replace(table, build_filter(staged, FILM_KEY))


def screen_incoming(
    deliveries: DataFrame, warehouse: Warehouse, table: str = BLOOM_FILTER_TABLE
) -> DataFrame:
    """Probe the filter for each valid film; a false ``maybe_staged`` means it is definitely new."""
    valid = validate_deliveries(deliveries).clean("record_id")
    films = valid.groupBy(*FILM_KEY).agg(count_distinct("record_id").alias("records"))
    return probe_filter(films, FILM_KEY, warehouse.read(table), "maybe_staged")
