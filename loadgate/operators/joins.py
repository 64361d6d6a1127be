"""A skew-resistant join between a large DataFrame and a lookup table with few rows per key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from loadgate.functions.numbers import ceil_div
from loadgate.functions.text import column, unique_column_name
from loadgate.sources.scratch import SizedDataFrame, snapshot

BROADCAST_LIMIT_SETTING = "spark.loadgate.maxBroadcastBytes"
_DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024


def fits_broadcast(table: SizedDataFrame) -> bool:
    """True if the table's measured size is within the broadcast limit."""
    conf = table.rows.sparkSession.conf
    return table.size <= int(
        conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT))
    )


def lookup(
    df: DataFrame, table: SizedDataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``table`` without shuffling all rows of a skewed key to one task.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. A small table is broadcast.
    Otherwise skewed keys are salted and their rows in ``table`` are replicated once per salt.
    """
    if fits_broadcast(table):
        return df.join(broadcast(table.rows), on, how)

    key_column, salt_column, salt_count_column = (
        unique_column_name(name, df, table.rows) for name in ("key", "salt", "salts")
    )
    join_key = struct(*map(column, on))
    salt_count = coalesce(salt_count_column, lit(1))
    skewed_keys = broadcast(
        _find_skewed_keys(df, join_key).toDF(key_column, salt_count_column)
    )

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = input_df.withColumn(key_column, join_key).join(
            skewed_keys, key_column, "left"
        )
        return joined_df.withColumn(salt_column, salt).drop(
            key_column, salt_count_column
        )

    scalar_columns = (column(name) for name, dtype in df.dtypes if "<" not in dtype)
    hashed_salt = pmod(xxhash64(spark_partition_id(), *scalar_columns), salt_count)
    exploded_salts = explode(sequence(lit(0), salt_count - 1))
    return (
        add_salt(df, hashed_salt)
        .join(add_salt(table.rows, exploded_salts), [*on, salt_column], how)
        .drop(salt_column)
    )


def _find_skewed_keys(df: DataFrame, key: Column) -> DataFrame:
    """Return salt counts for keys, including null, that exceed a quarter of an average partition.

    The result has at most four keys per shuffle partition.
    """
    num_buckets = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = df.groupBy(key.alias("_key")).count()
    total_rows = key_counts.agg(F.sum("count")).scalar()
    salt_counts = key_counts.select(
        "_key", ceil_div(col("count") * num_buckets, total_rows).alias("_salts")
    )
    return snapshot(salt_counts.where(col("_salts") > 1)).rows
