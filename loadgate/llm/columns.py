"""Column helpers for handling nulls, duplicate rows and name collisions in the operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from loadgate.functions.text import column, unique_column_name


def text_or_empty(name: str) -> Column:
    return coalesce(column(name).cast("string"), lit(""))


def row_key(id_column: str, text_column: str) -> Column:
    """Build a document key that handles null or duplicate ids and sorts by id, nulls last."""
    return F.struct(
        column(id_column).isNull().alias("has_no_id"),
        column(id_column).alias("id"),
        xxhash64(text_or_empty(text_column)).alias("text_hash"),
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    temp_col = unique_column_name("fields", df)
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)
