"""Validate upload headers against the spec before loading any records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_position,
    col,
    lit,
    size,
)

from loadgate.functions.csv_text import BYTE_ORDER_MARK, last_index
from loadgate.sources.uploads import csv_header
from loadgate.spec import DatasetSpec


def compare_headers(uploads: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Report each upload's missing, extra and duplicate column names and whether it is loadable.

    Names are compared exactly. Lists are joined with ``|``.
    """
    header = col("header")
    expected = lit(spec.headers)

    def is_duplicate(name: Column) -> Column:
        return array_position(header, name) <= last_index(header, name)

    duplicate_names = F.filter(array_distinct(header), is_duplicate)
    is_reordered = array_intersect(header, expected) != array_intersect(
        expected, header
    )
    missing_required = array_except(
        lit(spec.required_headers).cast("array<string>"), header
    )
    return uploads.withColumn("header", csv_header()).select(
        "file_id",
        size(header).alias("column_count"),
        array_join(array_except(expected, header), "|").alias("missing_names"),
        array_join(array_except(header, expected), "|").alias("extra_names"),
        array_join(duplicate_names, "|").alias("repeated_names"),
        is_reordered.alias("is_reordered"),
        col("csv_text").startswith(BYTE_ORDER_MARK).eqNullSafe(True).alias("has_bom"),
        (size(missing_required) == 0).alias("is_loadable"),
    )
