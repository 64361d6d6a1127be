"""Rankings and exact order statistics within groups of any size."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from loadgate.functions.numbers import ceil_div
from loadgate.operators.ordered import group_total, with_window_aggregates, sum_before

type Position = Callable[[Column], Column]


def top_n_per_group(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    limit: int,
    place: str = "place",
) -> DataFrame:
    """Return each group's first ``limit`` rows by ``order``, with a 1-based rank in ``place``.

    Spark also applies a small ``row_number`` limit before the shuffle, so each task emits at most
    ``limit`` rows per group. For larger limits, that map-side filter is applied explicitly.
    """

    def rank_and_limit(
        candidates_df: DataFrame, partition_cols: list[str]
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return candidates_df.withColumn(place, row_number).where(col(place) <= limit)

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = rank_and_limit(
            df.withColumn("_task", spark_partition_id()), [*keys, "_task"]
        ).drop("_task")
    return rank_and_limit(df, keys)


def quantile(numerator: int, denominator: int) -> Position:
    """Return a function mapping a count ``n`` to position ``ceil(n * numerator / denominator)``."""
    return lambda count: ceil_div(count * numerator, denominator)


def compute_order_statistics(
    df: DataFrame,
    keys: list[str],
    value_col: str,
    positions: Mapping[str, Position],
    weight_col: str | None = None,
) -> DataFrame:
    """Compute each group's ``value_count`` and the exact value at each named ascending position.

    Nulls are ignored, and ``weight_col`` is an optional frequency weight. Duplicate values are
    pre-aggregated before the shuffle, and the cumulative count never needs an entire group in a
    single task.
    """
    frequency = F.sum(weight_col) if weight_col else F.count("*")
    counts_df = (
        df.where(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(frequency.alias("_n"))
    )
    cumulative_df = with_window_aggregates(
        counts_df, keys, [value_col], _below=sum_before("_n"), _total=group_total("_n")
    )

    def get_value_at(position: Position) -> Column:
        offset = position(col("_total")) - col("_below")
        return F.max(when(offset.between(1, col("_n")), col(value_col)))

    return cumulative_df.groupBy(*keys).agg(
        F.max("_total").alias("value_count"),
        *(get_value_at(position).alias(name) for name, position in positions.items()),
    )
