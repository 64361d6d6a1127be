"""A blocked Bloom filter stored as a DataFrame, so that it need not fit on one machine.

A key hashes to one *block* of eight 64-bit words and sets one bit in each word. Building is a
``bit_or`` per block and probing is an equi-join on the block number (Putze, Sanders and
Singler, "Cache-, Hash- and Space-Efficient Bloom Filters", 2007).
"""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

_WORDS = [f"word_{i}" for i in range(8)]
_BITS_PER_BLOCK = 64 * len(_WORDS)


def _block_index(key_hash: Column, num_blocks: int) -> Column:
    return pmod(xxhash64(key_hash), lit(num_blocks))


def _bit_mask(key_hash: Column, word: str) -> Column:
    position = shiftrightunsigned(key_hash, 6 * _WORDS.index(word)).bitwiseAND(63)
    return call_function("shiftleft", lit(1).cast("bigint"), position.cast("int"))


def build_filter(df: DataFrame, keys: list[str], bits_per_key: int = 16) -> DataFrame:
    """Build a Bloom filter on ``keys``. 16 bits per key gives about 0.1% false positives."""
    key_hash = col("key_hash")
    hashes = df.dropna(subset=keys).select(xxhash64(*keys).alias("key_hash"))
    (num_distinct_keys,) = hashes.agg(approx_count_distinct(key_hash)).first()
    num_blocks = max(1, math.ceil(num_distinct_keys * bits_per_key / _BITS_PER_BLOCK))
    return (
        hashes.groupBy(_block_index(key_hash, num_blocks).alias("block_no"))
        .agg(*(bit_or(_bit_mask(key_hash, word)).alias(word) for word in _WORDS))
        .withColumn("blocks", lit(num_blocks).cast("bigint"))
    )


def probe_filter(
    df: DataFrame, keys: list[str], bloom_filter: DataFrame, flag_column: str
) -> DataFrame:
    """Add ``flag_column`` to rows with distinct keys; false means the key is definitely absent.

    The key columns must have the types they had when the filter was built.
    """
    (num_blocks,) = bloom_filter.select("blocks").first() or (1,)
    key_hash = col("_key_hash")
    bit_checks = (
        col(word).bitwiseAND(_bit_mask(key_hash, word)) != 0 for word in _WORDS
    )
    has_all_bits = reduce(operator.and_, bit_checks).eqNullSafe(True)
    return (
        df.withColumn("_key_hash", xxhash64(*keys))
        .withColumn("block_no", _block_index(key_hash, num_blocks))
        .join(bloom_filter, "block_no", "left")
        .select(*df.columns, has_all_bits.alias(flag_column))
    )
