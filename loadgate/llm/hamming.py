"""Connect all 64-bit fingerprints within a Hamming radius using exact, tiled comparison.

The difference in popcounts is a lower bound on Hamming distance, both over all 64 bits and summed
over disjoint segments. Spark groups fingerprints into blocks by popcount and joins only blocks
whose popcounts are within the radius. Each task splits two blocks into tiles, prunes tile pairs
using the popcounts of the four 16-bit segments, and compares the rest with XOR and popcount. It
returns a spanning forest rather than every matching pair.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from loadgate.functions.numbers import ceil_div
from loadgate.llm.tasks import map_batches, shuffle_partitions
from loadgate.operators.joins import lookup
from loadgate.sources.scratch import SizedDataFrame, snapshot

_TILE = 256
_MAX_AGREEING_PARTS = 4


class _UnionFind:
    """Disjoint-set forest with vectorized find and union operations."""

    def __init__(self, size: int) -> None:
        self._parents = np.arange(size)

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        while not np.array_equal(parents := self._parents[nodes], nodes):
            self._parents[nodes] = self._parents[parents]
            nodes = self._parents[nodes]
        return nodes

    def merge(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            left, right = self.roots(left), self.roots(right)
            left, right = left[left != right], right[left != right]
            np.minimum.at(
                self._parents, np.maximum(left, right), np.minimum(left, right)
            )


def _tile_block(block: pa.ListScalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block sorted into tiles, and each tile's min and max popcount per segment."""
    values = block.values.to_numpy().view(np.uint64)
    popcounts = np.bitwise_count(values.view(np.uint16)).astype(np.int8).reshape(-1, 4)
    order = np.lexsort((values, *popcounts.T))
    popcounts = popcounts[order]
    starts = np.arange(0, len(values), _TILE)
    return (
        values[order],
        np.minimum.reduceat(popcounts, starts),
        np.maximum.reduceat(popcounts, starts),
    )


def _compare_blocks(pairs: pa.RecordBatch, radius: int) -> Iterator[dict]:
    for left_block, right_block, is_same_block in zip(*pairs.columns):
        (left, left_min, left_max), (right, right_min, right_max) = _tile_block(
            left_block
        ), _tile_block(right_block)
        gaps = np.maximum(left_min[:, None] - right_max, right_min - left_max[:, None])
        is_candidate = gaps.clip(min=0).sum(axis=2) <= radius
        if is_same_block.as_py():
            nodes, is_candidate = left, np.triu(is_candidate)
        else:
            nodes = np.concatenate([left, right])
        forest = _UnionFind(len(nodes))
        right_offset = len(nodes) - len(right)
        for a, b in (np.argwhere(is_candidate) * _TILE).tolist():
            distances = np.bitwise_count(
                left[a : a + _TILE, None] ^ right[b : b + _TILE]
            )
            if distances.min() <= radius:
                rows, columns = np.nonzero(distances <= radius)
                forest.merge(a + rows, right_offset + b + columns)
        roots = nodes[forest.roots(np.arange(len(nodes)))]
        yield {
            "a": nodes[nodes != roots].view(np.int64),
            "b": roots[nodes != roots].view(np.int64),
        }


def _bucket_keys(count: int, radius: int, bucket_size: int) -> Column:
    """Return a fingerprint's bucket keys; any two fingerprints within the radius share a bucket.

    A single bucket is used when that is cheapest. Comparison within a bucket is quadratic, so
    larger inputs are partitioned: with the bits split into ``radius + n`` segments, two
    fingerprints within the radius agree on at least ``n``, and each combination of ``n`` segments
    is hashed to one bucket key.
    """

    def estimate_cost(num_matching: int) -> float:
        cardinality = 2 ** (64 * num_matching // max(radius + num_matching, 1))
        return comb(radius + num_matching, num_matching) * max(
            min(count, bucket_size), count / cardinality
        )

    num_matching = min(range(_MAX_AGREEING_PARTS + 1), key=estimate_cost)
    if not num_matching:
        return array(lit(0))
    boundaries = [
        64 * i // (radius + num_matching) for i in range(radius + num_matching + 1)
    ]
    segment_masks = [(1 << stop) - (1 << start) for start, stop in pairwise(boundaries)]
    masks = np.array(
        [sum(subset) for subset in combinations(segment_masks, num_matching)], np.uint64
    )
    buckets_per_mask = ceil(count / bucket_size)
    masked = (
        col("fingerprint").bitwiseAND(mask) for mask in masks.view(np.int64).tolist()
    )
    return array(
        *(
            i * buckets_per_mask + pmod(xxhash64(bits), buckets_per_mask)
            for i, bits in enumerate(masked)
        )
    )


def _block_ranges(
    bucketed_df: DataFrame, radius: int, block_size: int
) -> SizedDataFrame:
    """Return the block ids of each bucket and popcount, and the id range to compare them with."""
    popcount_window = Window.partitionBy("lane").orderBy("ones")

    def cumulative_blocks(popcount_offset: int) -> Column:
        frame = popcount_window.rangeBetween(Window.unboundedPreceding, popcount_offset)
        return coalesce(F.sum("blocks").over(frame), lit(0))

    counts_df = bucketed_df.groupBy("lane", "ones").agg(
        ceil_div(F.count("*"), block_size).alias("blocks")
    )
    range_columns = {
        "first_block": cumulative_blocks(-1),
        "reach_from": cumulative_blocks(-radius - 1),
        "reach_to": cumulative_blocks(radius) - 1,
    }
    return snapshot(counts_df.withColumns(range_columns))


def find_hamming_edges(
    fingerprints: SizedDataFrame, radius: int, block_size: int
) -> DataFrame:
    """Return edges (``a``, ``b``) spanning the distinct ``fingerprint`` values within the radius.

    A task holds at most two blocks of about ``block_size`` fingerprints, regardless of skew. The
    block size affects only the execution plan, never the connected components.
    """
    bucketed_df = fingerprints.rows.select(
        "fingerprint",
        bit_count("fingerprint").alias("ones"),
        explode(_bucket_keys(fingerprints.count, radius, 4 * block_size)).alias("lane"),
    )
    block_id = col("first_block") + pmod(xxhash64("fingerprint"), "blocks")
    blocks_df = (
        lookup(
            bucketed_df,
            _block_ranges(bucketed_df, radius, block_size),
            ["lane", "ones"],
        )
        .groupBy("lane", block_id.alias("block"), "reach_from", "reach_to")
        .agg(collect_list("fingerprint").alias("values"))
    )
    join_keys = ["lane", "low", "high"]

    def build_join_side(low: Column, high: Column, values_column: str) -> DataFrame:
        # An explicit count stops Spark from coalescing partitions that are small but CPU-heavy.
        df = blocks_df.select("lane", low, high, "values").toDF(
            *join_keys, values_column
        )
        return df.repartition(shuffle_partitions(df.sparkSession), *join_keys)

    left_df = build_join_side(
        col("block"), explode(sequence("block", "reach_to")), "lefts"
    )
    right_df = build_join_side(
        explode(sequence("reach_from", "block")), col("block"), "rights"
    )
    pairs_df = left_df.join(right_df, join_keys).select(
        "lefts", "rights", col("low") == col("high")
    )
    return map_batches(
        pairs_df, partial(_compare_blocks, radius=radius), "a long, b long"
    )
