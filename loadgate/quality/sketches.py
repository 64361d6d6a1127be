"""Approximate profiling with sketches whose size is independent of the row count."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    map_from_arrays,
    pmod,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    when,
    xxhash64,
)

from loadgate.datasets import movies
from loadgate.functions.numbers import finite_or_null, strict_number
from loadgate.functions.text import column
from loadgate.functions.times import utc_date
from loadgate.operators.cells import include_empty_columns, melt

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# With 2**14 entries, distinct count estimates have a relative standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14
# A KLL sketch of this size has a rank error below 0.05%.
_QUANTILE_SKETCH_SIZE = 8_192
_MERGE_SHARDS = 1_000


def _sketch_columns(
    df: DataFrame,
    group_cols: list[str],
    build: Callable[[Column], Column],
    merge: Callable[[Column], Column],
) -> DataFrame:
    """Compute ``rows``, ``filled`` (non-null count) and a ``sketch`` per group and value column.

    Every scan task produces a partial sketch, and a single task cannot merge a million of them.
    They are merged in two stages: first per shard, then per column.
    """
    value_cols = [name for name in df.columns if name not in group_cols]
    agg_exprs = (
        struct(count(cell).alias("filled"), build(cell).alias("sketch")).alias(name)
        for name, cell in zip(value_cols, map(column, value_cols), strict=True)
    )
    shard_sketches = (
        df.withColumn("_shard", pmod(spark_partition_id(), lit(_MERGE_SHARDS)))
        .groupBy(*group_cols, "_shard")
        .agg(count("*").alias("_rows"), *agg_exprs)
    )
    return (
        melt(shard_sketches, value_cols, *group_cols, "_rows", into="summary")
        .groupBy(*group_cols, "field_name")
        .agg(
            F.sum("_rows").alias("rows"),
            F.sum("summary.filled").alias("filled"),
            merge(col("summary.sketch")).alias("sketch"),
        )
    )


def build_daily_sketches(deliveries: DataFrame, columns: list[str]) -> DataFrame:
    """Build a count and HyperLogLog sketch of non-empty values per feed, UTC arrival day and column.

    Values are hashed first so that a sort-based aggregation moves only eight bytes per value.
    """
    hashes = (
        when(column(name) != "", xxhash64(column(name))).alias(name) for name in columns
    )
    return _sketch_columns(
        deliveries.select("feed", utc_date("arrived_at").alias("arrival_day"), *hashes),
        ["feed", "arrival_day"],
        build=lambda value: hll_sketch_agg(value, _HLL_LG_CONFIG_K),
        merge=hll_union_agg,
    )


def estimate_distinct_counts(
    daily_sketches: DataFrame, columns: list[str]
) -> DataFrame:
    """Merge daily sketches to estimate each column's distinct count, per feed and overall."""
    non_empty_count = F.sum("filled")
    estimate = least(hll_sketch_estimate(hll_union_agg("sketch")), non_empty_count)
    metrics = non_empty_count.alias("filled_cells"), estimate.alias("distinct_estimate")

    per_feed = daily_sketches.groupBy("feed", "field_name").agg(*metrics)
    overall = include_empty_columns(
        daily_sketches.groupBy("field_name").agg(*metrics), columns
    ).fillna(0)
    return per_feed.select(lit("feed").alias("grain"), "*").union(
        overall.select(lit("total"), lit("all"), "*")
    )


def estimate_percentiles(
    df: DataFrame, columns: list[str], group_col: str
) -> DataFrame:
    """Estimate percentiles of finite values per column and group. Estimates are observed values."""
    parsed = df.select(
        group_col, *(strict_number(column(name)).alias(name) for name in columns)
    )
    sketches = _sketch_columns(
        parsed.withColumns({name: finite_or_null(column(name)) for name in columns}),
        [group_col],
        build=lambda value: kll_sketch_agg_double(value, _QUANTILE_SKETCH_SIZE),
        merge=lambda sketch: kll_merge_agg_double(sketch, _QUANTILE_SKETCH_SIZE),
    )
    probabilities = lit([percentile / 100 for percentile in PERCENTILES])
    estimates = kll_sketch_get_quantile_double("sketch", probabilities)
    by_percentile = map_from_arrays(lit(list(PERCENTILES)), estimates)
    return (
        sketches.where(col("filled") > 0)
        .select(
            group_col,
            "field_name",
            "filled",
            explode(by_percentile).alias("pct", "estimate"),
        )
        .select(
            group_col,
            "field_name",
            "pct",
            col("filled").alias("value_count"),
            "estimate",
        )
    )


def find_frequent_values(
    df: DataFrame, columns: list[str], min_support: float = 0.01
) -> DataFrame:
    """Find all values with a frequency of at least ``min_support``, and none below half of it.

    Builds one frequent-items sketch per column in a single pass. With ``30 / min_support``
    counters, the frequency error is under a quarter of ``min_support``, so a threshold of
    ``0.75 * min_support`` satisfies both guarantees.
    """
    max_items_tracked = lit(int(30 / min_support))
    top_k = lit(int(2 / min_support))
    sketches = _sketch_columns(
        df.select(*map(column, columns)),
        [],
        build=lambda value: call_function(
            "approx_top_k_accumulate", value, max_items_tracked
        ),
        merge=lambda sketch: call_function(
            "approx_top_k_combine", sketch, max_items_tracked
        ),
    )
    top_values = call_function("approx_top_k_estimate", col("sketch"), top_k)
    return (
        sketches.select(
            "field_name", "rows", inline(top_values).alias("cell", "count_estimate")
        )
        .where(col("cell").isNotNull())
        .where(col("count_estimate") >= 0.75 * min_support * col("rows"))
        .drop("rows")
    )


def estimate_feed_overlap(deliveries: DataFrame) -> DataFrame:
    """Estimate the number of films in the union and intersection of each pair of feeds.

    Rows are aggregated to one theta sketch per feed, so only the sketches are self-joined.
    """
    films = movies.select_valid_values(deliveries, movies.FILM_KEY, "feed")
    sketches = _sketch_columns(
        films.select("feed", xxhash64(*movies.FILM_KEY).alias("film")),
        ["feed"],
        build=lambda film_hash: theta_sketch_agg(film_hash, _HLL_LG_CONFIG_K),
        merge=lambda sketch: theta_union_agg(sketch, _HLL_LG_CONFIG_K),
    ).select("feed", "sketch")
    left = sketches.toDF("feed_a", "a")
    right = sketches.toDF("feed_b", "b")
    pairs = left.join(right, col("feed_a") < col("feed_b"))
    union_size = theta_sketch_estimate(theta_union("a", "b", _HLL_LG_CONFIG_K))
    intersection_size = theta_sketch_estimate(theta_intersection("a", "b"))
    return pairs.select(
        "feed_a",
        "feed_b",
        union_size.alias("either_estimate"),
        least(intersection_size, union_size).alias("both_estimate"),
    )
