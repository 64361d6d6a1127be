"""Merge captures from multiple web archives into one index, sorted by URL key and timestamp.

This is an external merge sort. Each task sorts its captures into runs that fit in memory, every
run is range-partitioned on the same sampled bounds, and the runs in each range are merged with a
loser tree. The bounds are full sort keys, so a heavily crawled URL can span several ranges.
"""

from collections.abc import Iterable, Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lag,
    lit,
    lower,
    lpad,
    max_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from loadgate.functions.text import unique_column_name
from loadgate.llm.arrays import lengths_to_offsets, concat_ranges, runs
from loadgate.llm.columns import text_or_empty, with_struct_fields
from loadgate.llm.tasks import map_batches, map_groups, shuffle_partitions
from loadgate.sources.scratch import SizedDataFrame, snapshot

_SAMPLES_PER_RANGE = 32
_MAX_RANGES = 1 << 17


def url_key(url: Column) -> Column:
    """Canonicalize a URL into a SURT-style sort key, such as ``com,example)/a?x=1&y=2``.

    The key is lowercase, with the host labels reversed and the query parameters sorted. It
    contains no scheme, user info, ``www.``, default port, fragment or whitespace.
    """
    url_pattern = r"^(?:[a-z][a-z0-9+.-]*+://)?(?:[^/?#@]*+@)?(?:www\.)?([^/?#]*)([^?#]*)\??([^#]*)"
    normalized_url = regexp_replace(lower(url), r"[\x00-\x20]", "%20")
    host, path, query = (
        regexp_extract(normalized_url, url_pattern, group) for group in (1, 2, 3)
    )
    labels = split(regexp_replace(host, r":[0-9]*+\z", ""), r"\.")
    return concat(
        array_join(reverse(labels), ","),
        regexp_extract(host, r":(?!80\z|443\z)[0-9]++\z", 0),
        lit(")"),
        when(path == "", "/").otherwise(path),
        when(query == "", "").otherwise("?"),
        array_join(sort_array(split(query, "&")), "&"),
    )


def merge_order(sorted_runs: Sequence[Iterable]) -> Iterator[int]:
    """Yield the run index of each key in merged order, breaking ties by run index.

    Each internal node of the loser tree stores the loser of its comparison, so replacing the
    winner takes one comparison per level.
    """
    iterators = list(map(iter, sorted_runs))
    num_runs = len(sorted_runs)

    def next_entry(run: int) -> tuple:
        """Return the run's next tree entry; exhausted runs sort last."""
        for key in iterators[run]:
            return False, key, run
        return True, run, run

    winners = [None] * num_runs + [next_entry(run) for run in range(num_runs)]
    losers = [None] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    winner = winners[1] if num_runs else (True,)
    while not winner[0]:
        run = winner[2]
        yield run
        winner = next_entry(run)
        node = (num_runs + run) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2


def _sample_range_bounds(entries: SizedDataFrame, range_rows: int) -> np.ndarray:
    """Sample keys that split the entries into roughly equal ranges; Spark sorts the sample."""
    target_ranges = max(
        ceil(entries.count / range_rows), shuffle_partitions(entries.rows.sparkSession)
    )
    fraction = (
        min(target_ranges, _MAX_RANGES) * _SAMPLES_PER_RANGE / max(entries.count, 1)
    )
    sample_df = (
        entries.rows.select("key")
        .sample(fraction=min(fraction, 1.0), seed=0)
        .orderBy("key")
    )
    indexed_df = sample_df.withColumn("number", monotonically_increasing_id())
    keys = indexed_df.where(col("number") % _SAMPLES_PER_RANGE == 0).toArrow()["key"]
    return np.unique(keys.to_numpy())


def _partition_sorted_run(batch: pa.RecordBatch, bounds: np.ndarray) -> Iterator[dict]:
    run = batch.sort_by("key")
    range_ids = np.searchsorted(
        bounds, run["key"].to_numpy(zero_copy_only=False), "right"
    )
    starts, lengths = runs(range_ids)
    segments = pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), run.to_struct_array()
    )
    yield {"part": range_ids[starts], "run": segments}


def _merge_range(pieces: pa.Table) -> pa.Table:
    """Merge one range's sorted runs, adding row numbers for the range and for each URL in it."""
    sorted_runs = pieces["run"].combine_chunks()
    keys = [
        run.values.field("key").to_numpy(zero_copy_only=False) for run in sorted_runs
    ]
    positions = np.argsort(np.fromiter(merge_order(keys), np.int64), kind="stable")
    merged = pa.Table.from_struct_array(
        sorted_runs.flatten().take(np.argsort(positions))
    )
    _, lengths = runs(merged["url_key"].to_numpy())
    return (
        merged.drop_columns("key")
        .append_column("part", pa.repeat(pieces["part"][0], len(merged)))
        .append_column("place", pa.array(np.arange(1, len(merged) + 1)))
        .append_column(
            "place_in_url", pa.array(concat_ranges(np.ones_like(lengths), lengths))
        )
    )


def _compute_range_offsets(merged_df: DataFrame) -> DataFrame:
    """Return each range's first URL and count of preceding captures, overall and for that URL."""
    range_stats_df = merged_df.groupBy("part").agg(
        count("*").alias("size"),
        F.min("url_key").alias("first_url"),
        F.max("url_key").alias("last_url"),
        max_by("place_in_url", "place").alias("tail"),
    )
    window = Window.orderBy("part")
    cumulative_df = range_stats_df.withColumn(
        "tail", F.sum("tail").over(window.partitionBy("last_url"))
    )
    continues_url = lag("last_url").over(window) == col("first_url")
    return cumulative_df.select(
        "part",
        "first_url",
        (F.sum("size").over(window) - col("size")).alias("before"),
        when(continues_url, lag("tail").over(window))
        .otherwise(0)
        .alias("before_in_url"),
    )


def capture_history(records: DataFrame, *, range_rows: int = 200_000) -> DataFrame:
    """Add ``url_key``, ``position`` in the merged index and ``capture_no`` in the URL's history.

    ``records`` requires the ``url``, ``captured_at``, ``record_id``, ``file`` and ``offset``
    columns from ``read_warc``; drop the payload first to avoid shuffling it. Both row numbers
    start at 1. Each task merges about ``range_rows`` captures at a time.

    Timestamp ties are broken by record id, then by a hash of the storage location; duplicate rows
    get distinct numbers. A null URL is treated as empty, and null timestamps sort first.
    """
    spark = records.sparkSession
    unsigned_micros = unix_micros("captured_at").cast("decimal(20)") + lit(
        (1 << 63) - 1
    )
    time_key = coalesce(lpad(unsigned_micros.cast("string"), 20, "0"), lit(""))
    location_hash = F.hex(xxhash64("file", "offset"))
    surt_key = url_key(text_or_empty("url"))
    entries = snapshot(
        records.select(
            concat_ws(" ", surt_key, time_key, "record_id", location_hash).alias("key"),
            surt_key.alias("url_key"),
            struct("*").alias("record"),
        )
    )
    bounds_bc = spark.sparkContext.broadcast(_sample_range_bounds(entries, range_rows))
    segments_df = map_batches(
        entries.rows,
        lambda batch: _partition_sorted_run(batch, bounds_bc.value),
        f"part long, run array<struct<{entries.rows.schema.toDDL()}>>",
    )
    schema = f"{entries.rows.drop('key').schema.toDDL()}, part long, place long, place_in_url long"
    merged_df = snapshot(map_groups(segments_df, "part", _merge_range, schema)).rows

    url_offset = when(
        col("url_key") == col("first_url"), col("before_in_url")
    ).otherwise(0)
    index_fields = struct(
        "url_key",
        (col("before") + col("place")).alias("position"),
        (url_offset + col("place_in_url")).alias("capture_no"),
    )
    temp_col = unique_column_name("added", records)
    joined_df = merged_df.join(broadcast(_compute_range_offsets(merged_df)), "part")
    return with_struct_fields(
        joined_df.select("record.*", index_fields.alias(temp_col)), col(temp_col)
    ).drop(temp_col)
