"""Window functions over ordered groups that may be too large for one task.

``Window.partitionBy(key)`` sends each group to a single task, and the data is skewed: one film or
feed may hold a third of all rows. Here the rows are range-partitioned by group and sort order into
partitions (*slices*) of about equal size, so a large group spans many slices. Windows are evaluated
within each slice. Only groups that cross a slice boundary need extra work: their partial
aggregates, at most two per slice, are broadcast and merged into the group's other slices.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    last,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from loadgate.sources.scratch import snapshot

_SLICE_BYTES = 128 << 20
_UNKNOWN_SIZE = 1 << 62


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate over a row's preceding rows, following rows, or entire group.

    ``fold`` aggregates values over a window, ``summarise`` computes one slice's partial aggregate
    given the sort order, and ``merge`` combines the result within a slice with the result carried
    over from the other slices.
    """

    value: Column | str
    reach: Literal["before", "after", "all"]
    fold: Callable[[Column | str], Column]
    summarise: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]

    @property
    def column(self) -> Column:
        return col(self.value) if isinstance(self.value, str) else self.value


def _last_non_null(value: Column | str) -> Column:
    return last(value, ignorenulls=True)


def _last_of_slice(value: Column, order: Column) -> Column:
    return max_by(value, when(value.isNotNull(), order))


def _first_of_slice(value: Column, order: Column) -> Column:
    return min_by(value, when(value.isNotNull(), order))


def _sum_of_slice(value: Column, _order: Column) -> Column:
    return F.sum(value)


def _add(within: Column, carried: Column) -> Column:
    return zeroifnull(within) + zeroifnull(carried)


def _coalesce_carry_first(within: Column, carried: Column) -> Column:
    return coalesce(carried, within)


def previous_non_null(value: Column | str) -> WindowAggregate:
    """Build an aggregate for the nearest preceding non-null value."""
    return WindowAggregate(value, "before", _last_non_null, _last_of_slice, coalesce)


def next_non_null(value: Column | str) -> WindowAggregate:
    """Build an aggregate for the nearest following non-null value."""
    return WindowAggregate(value, "after", _last_non_null, _first_of_slice, coalesce)


def sum_before(value: Column | str) -> WindowAggregate:
    """Build a running sum that excludes the current row; it is 0 for a group's first row."""
    return WindowAggregate(value, "before", F.sum, _sum_of_slice, _add)


def group_total(value: Column | str) -> WindowAggregate:
    """Build an aggregate for the sum over the entire group."""
    return WindowAggregate(value, "all", F.sum, _sum_of_slice, _coalesce_carry_first)


def _build_window(
    frame: str, partition_cols: list[str], order: list[str]
) -> WindowSpec:
    """Build a window; "after" reverses the sort, as Spark recomputes forward frames per row."""
    direction = desc if frame == "after" else asc
    window = Window.partitionBy(*partition_cols).orderBy(*map(direction, order))
    frame_end = Window.unboundedFollowing if frame == "all" else -1
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _slice_count(rows: DataFrame) -> int:
    """Return the shuffle partition count, raised if the largest scan needs more slices."""
    scans = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    scan_sizes = (
        int(str(scans.apply(i).stats().sizeInBytes())) for i in range(scans.size())
    )
    max_scan_bytes = max(
        (size for size in scan_sizes if size < _UNKNOWN_SIZE), default=0
    )
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, max_scan_bytes // _SLICE_BYTES)


def _partition_by_range(
    rows: DataFrame, keys: list[str], order: list[str], num_slices: int
) -> DataFrame:
    """Range-partition and materialise the rows, as Spark resamples boundaries on each execution."""
    hashed_df = rows.withColumn("_hash", xxhash64(struct(*keys)))
    partitioned_df = hashed_df.repartitionByRange(num_slices, "_hash", *order)
    return snapshot(partitioned_df.withColumn("_slice", spark_partition_id())).rows


def _carried(
    sliced_df: DataFrame, order: list[str], aggregates: dict[str, WindowAggregate]
) -> DataFrame:
    """Compute the aggregate values to carry into each slice of a group that spans several."""
    boundary_groups_df = (
        sliced_df.groupBy("_slice").agg(F.min("_hash").alias("_hash")).drop("_slice")
    )
    partials_df = (
        sliced_df.join(broadcast(boundary_groups_df), "_hash", "left_semi")
        .groupBy("_group", "_slice")
        .agg(
            *(
                agg.summarise(col(n), struct(*order)).alias(n)
                for n, agg in aggregates.items()
            )
        )
    )
    carry_cols = (
        agg.fold(name)
        .over(_build_window(agg.reach, ["_group"], ["_slice"]))
        .alias(name)
        for name, agg in aggregates.items()
    )
    return partials_df.select("_group", "_slice", struct(*carry_cols).alias("_carried"))


def with_window_aggregates(
    rows: DataFrame, keys: list[str], order: list[str], **aggregates: WindowAggregate
) -> DataFrame:
    """Add one column per aggregate, computed within each group defined by ``keys``.

    ``order`` must uniquely identify each row within its group.
    """
    input_cols = {name: agg.column for name, agg in aggregates.items()}
    num_slices = _slice_count(rows)
    sliced_df = _partition_by_range(rows, keys, order, num_slices).withColumns(
        {"_group": struct(*keys), **input_cols}
    )
    window_cols = {
        name: agg.fold(name).over(
            _build_window(agg.reach, ["_hash", *keys, "_slice"], order)
        )
        for name, agg in aggregates.items()
    }
    carry_df = _carried(
        sliced_df, order, aggregates
    )  # Safe to broadcast: at most two rows per slice.
    merged_cols = {
        n: agg.merge(col(n), col("_carried")[n]) for n, agg in aggregates.items()
    }
    return (
        sliced_df.repartitionById(num_slices, "_slice")
        .withColumns(window_cols)
        .join(broadcast(carry_df), ["_group", "_slice"], "left")
        .withColumns(merged_cols)
        .select(*rows.columns, *aggregates)
    )
