"""Group and deduplicate documents by the Hamming distance between their SimHash fingerprints."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr
from xxhash import xxh64_intdigest

from loadgate.functions.text import unique_column_name
from loadgate.llm.columns import row_key, text_or_empty
from loadgate.llm.hamming import find_hamming_edges
from loadgate.llm.tasks import sliced_udf
from loadgate.operators.graph import connected_components
from loadgate.operators.joins import lookup
from loadgate.sources.scratch import snapshot

SHINGLE_WORDS = 4
RADIUS = 4
BLOCK_SIZE = 1 << 16

_SEED = 42
_SHINGLE_BATCH_SIZE = (1 << 16) - 1


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash: the strict bitwise majority of the XXH64 shingle hashes."""
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _assign_duplicate_groups(
    documents: DataFrame,
    id_column: str,
    text_column: str,
    shingle_words: int,
    radius: int,
    block_size: int,
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint``, ``group`` and ``first``.

    ``first`` is the smallest key in the group, or null if the group has only one row.
    """

    def compute_fingerprints(texts: pa.Array) -> list[int]:
        return [
            simhash(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]

    fingerprint_udf = sliced_udf(documents.sparkSession, compute_fingerprints, "long")
    fingerprints = snapshot(
        documents.select(
            row_key(id_column, text_column).alias("key"),
            fingerprint_udf(text_or_empty(text_column)).alias("fingerprint"),
        )
    )
    distinct = fingerprints.bounding(fingerprints.rows.select("fingerprint").distinct())
    components = connected_components(find_hamming_edges(distinct, radius, block_size))
    groups = components.bounding(components.rows.toDF("fingerprint", "group"))
    members = lookup(fingerprints.rows, groups, ["fingerprint"], "left").withColumn(
        "group", coalesce("group", "fingerprint")
    )
    stats = members.groupBy("group").agg(
        F.min("key").alias("first"), count("*").alias("size")
    )
    return lookup(
        members, snapshot(stats.where("size > 1").drop("size")), ["group"], "left"
    )


def near_duplicate_groups(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the smallest id in its group).

    Text is ASCII-lowercased and split on ASCII whitespace. Groups are the connected components of
    the graph that links fingerprints within Hamming distance ``radius``. Only fingerprints are
    shuffled, and they are deduplicated before comparison.

    A text shorter than ``shingle_words`` forms a single shingle. Null or blank text has
    fingerprint 0, which is matched like any other. Duplicate input rows are preserved. Rows with
    a null id are grouped as usual; ``component_id`` is null if every id in the group is null.
    """
    return _assign_duplicate_groups(
        documents, id_column, text_column, shingle_words, radius, block_size
    ).select(
        col("key.id").alias(id_column),
        "fingerprint",
        coalesce("first", "key")["id"].alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` group, choosing the smallest id."""
    key = unique_column_name("key", documents)
    grouped = _assign_duplicate_groups(
        documents, id_column, text_column, shingle_words, radius, block_size
    )
    counts = grouped.groupBy(
        col("key").alias(key), expr("key = first").alias("stays")
    ).count()
    duplicates = snapshot(counts.where(~col("stays") | (col("count") > 1)))

    keyed = documents.withColumn(key, row_key(id_column, text_column))
    deduped = lookup(
        keyed, duplicates.bounding(duplicates.rows.select(key)), [key], "left_anti"
    )
    tied_min_keys = duplicates.rows.where("stays").select(key)
    if not tied_min_keys.isEmpty():
        tied_rows = lookup(
            keyed, duplicates.bounding(tied_min_keys), [key], "left_semi"
        )
        deduped = deduped.union(tied_rows.dropDuplicates([key]))
    return deduped.drop(key)
