"""Unpivot to one row per cell, for reports that process all columns uniformly."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, explode, lit

from loadgate.functions.text import column


def melt(
    df: DataFrame, column_names: list[str], *id_columns: str, into: str = "cell"
) -> DataFrame:
    """Unpivot the named columns to ``field_name`` and a value column, keeping ``id_columns``."""
    return df.unpivot(
        list(id_columns), [column(name) for name in column_names], "field_name", into
    )


def count_cell_values(
    df: DataFrame, column_names: list[str], *group_columns: str
) -> DataFrame:
    """Count the ``occurrences`` of each distinct value, so that later steps process it once."""
    cells = melt(df, column_names, *group_columns)
    return cells.groupBy(*group_columns, "field_name", "cell").agg(
        count("*").alias("occurrences")
    )


def include_empty_columns(
    column_stats: DataFrame, column_names: list[str]
) -> DataFrame:
    """Add a row of nulls for each column that has no cells, as in an empty table."""
    single_row_df = column_stats.sparkSession.range(1, numPartitions=1)
    fields_df = single_row_df.select(explode(lit(column_names)).alias("field_name"))
    return fields_df.join(column_stats, "field_name", "left")
