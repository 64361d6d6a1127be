"""Detect exact and near-duplicate benchmark contamination in documents.

A sliding window the size of each benchmark item is fingerprinted with SimHash at every word of a
document. Item fingerprints are indexed by four 16-bit blocks: two fingerprints within the Hamming
radius differ by at most a quarter of the radius in some block, so the index has no false negatives
(Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing", 2012). Each
candidate window is then verified against the item by the exact weighted Jaccard similarity of
their shingles.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, pmod, xxhash64

from loadgate.functions.text import column
from loadgate.llm.arrays import lengths_to_offsets, concat_ranges, window_hashes
from loadgate.llm.columns import text_or_empty
from loadgate.llm.tasks import sliced_udf
from loadgate.llm.words import TokenizedTexts, fold, word_spans
from loadgate.sources.scratch import snapshot

_LEAKS_SCHEMA = (
    "array<struct<item_id: long, similarity: double, span_start: long, span_end: long>>"
)
_BLOCKS, _BLOCK_VALUES = 4, 1 << 16
# Bitmask over a fingerprint's four lookup bytes that selects the flag for block i from byte i.
_BLOCK_FLAGS = np.array([1 << block for block in range(_BLOCKS)], np.uint8).view(
    np.uint32
)
_WINDOW_BATCH_SIZE = 6144
# These hashes are bitwise complements, so alternating them as padding does not affect a SimHash.
_PADDING_HASHES = np.array([0x5555_5555_5555_5555, 0xAAAA_AAAA_AAAA_AAAA], np.uint64)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match thresholds and benchmark batch limits for leak detection.

    A window matches an item if their fingerprints differ in at most ``radius`` bits and their
    shingles of ``shingle_words`` words reach ``min_similarity``. A benchmark that exceeds
    ``batch_items`` or ``batch_bytes`` is searched in batches of about that size, one scan each.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 11
    batch_items: int = 20_000
    batch_bytes: int = 8 << 20


class HammingIndex:
    """Multi-index hash table for Hamming radius queries over 64-bit fingerprints.

    Each block of a stored fingerprint is indexed under its own value and all values within the
    per-block radius, so a query needs only one lookup per block.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        masks = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _BLOCKS
        )
        values = fingerprints.view(np.uint16).reshape(-1, 1, _BLOCKS) ^ masks[:, None]
        keys = (values * _BLOCKS + np.arange(_BLOCKS)).ravel()
        counts = np.bincount(keys, minlength=_BLOCK_VALUES * _BLOCKS)
        self._fingerprints = fingerprints
        self._radius = radius
        self._flags = np.packbits(
            counts.reshape(-1, _BLOCKS) > 0, 1, bitorder="little"
        ).ravel()
        self._offsets = lengths_to_offsets(counts).astype(np.int32)
        self._entries = (np.argsort(keys) // (len(masks) * _BLOCKS)).astype(np.int32)

    def _listed_blocks(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return four bytes per fingerprint, each nonzero if that block's value is indexed."""
        flags = self._flags.take(fingerprints.view(np.uint16), mode="wrap")
        return flags.view(np.uint32) & _BLOCK_FLAGS

    def listed(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the indices of fingerprints with an indexed block, as a prefilter for ``near``."""
        return np.flatnonzero(self._listed_blocks(fingerprints) != 0)

    def near(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, stored) index pairs within the radius, once per matching block."""
        hits = np.flatnonzero(self._listed_blocks(fingerprints).view(np.uint8) != 0)
        keys = fingerprints.view(np.uint16)[hits].astype(np.intp) * _BLOCKS + (
            hits & (_BLOCKS - 1)
        )
        starts = self._offsets[keys]
        counts = self._offsets[keys + 1] - starts
        query_idx = np.repeat(hits // _BLOCKS, counts)
        stored_idx = self._entries[concat_ranges(starts, counts)]
        in_radius = (
            np.bitwise_count(fingerprints[query_idx] ^ self._fingerprints[stored_idx])
            <= self._radius
        )
        return query_idx[in_radius], stored_idx[in_radius]


class _BitPrefixSums:
    """Per-bit prefix sums over a sequence of hashes, used to compute the SimHash of any window.

    Several counters are packed into each machine word. Carries between them cancel out when two
    sums are subtracted, as long as the window's own counts fit in the counter dtype.
    """

    def __init__(self, hashes: np.ndarray, counter_dtype: np.dtype) -> None:
        bits = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .astype(counter_dtype, copy=False)
        )
        self._counter = counter_dtype
        self._sums = np.zeros((len(hashes) + 1, 8 * counter_dtype.itemsize), np.uint64)
        np.cumsum(bits.view(np.uint64), axis=0, out=self._sums[1:])

    def simhashes(self, length: int, max_windows: int) -> np.ndarray:
        """Return the SimHash of each window of ``length`` hashes, up to ``max_windows``."""
        end_sums = self._sums[length : length + max_windows]
        bit_counts = (end_sums - self._sums[: len(end_sums)]).view(self._counter)
        return np.packbits(bit_counts > length // 2).view(np.uint64)


def _fingerprint_shape(num_words: int) -> tuple[int, int]:
    """Return the n-gram size and feature count for an item or window of ``num_words`` words.

    Features are word bigrams, which are less sensitive to edits than shingles. The count is
    rounded down to an odd number to avoid tied bits, and to one of 16 values per power of two so
    that items of similar length can share windows.
    """
    ngram_size = min(num_words, 2)
    num_features = num_words - ngram_size + 1
    return ngram_size, num_features - (num_features - 1) % (
        1 << max(num_features.bit_length() - 5, 1)
    )


def shingle_similarity(
    left: list[bytes], right: list[bytes], shingle_words: int
) -> float:
    """Return the Jaccard similarity of two passages, weighting shingles by their byte length.

    Every occurrence counts, and shingles of short, common words weigh less than rarer ones.
    """

    def shingle_weights(words: list[bytes]) -> Counter:
        shingles = Counter(
            zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
        )
        return Counter(
            {
                shingle: count * sum(map(len, shingle))
                for shingle, count in shingles.items()
            }
        )

    left_weights = shingle_weights(left)
    right_weights = shingle_weights(right)
    intersection = (left_weights & right_weights).total()
    return intersection / (left_weights.total() + right_weights.total() - intersection)


@dataclass(frozen=True)
class _PaddedTexts:
    """Concatenated texts, each padded on both sides so that windows can extend past its ends.

    Padding lets a window match an item truncated by the start or end of a text, and keeps the
    fingerprints of valid windows independent of adjacent texts.
    """

    words: TokenizedTexts
    margins: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, words: TokenizedTexts, max_padding: int) -> Self:
        padding = np.minimum(words.counts, max_padding)
        return cls(words, padding, lengths_to_offsets(words.counts + 2 * padding))

    def features(self, ngram_size: int) -> np.ndarray:
        """Return the hash of the n-gram starting at each position, or a padding hash if none."""
        padded = _PADDING_HASHES[
            concat_ranges(np.zeros_like(self.margins), np.diff(self.firsts)) & 1
        ]
        counts = np.maximum(self.words.counts - ngram_size + 1, 0)
        hashes = window_hashes(self.words.hashes, ngram_size)[
            concat_ranges(self.words.firsts[:-1], counts)
        ]
        padded[concat_ranges(self.firsts[:-1] + self.margins, counts)] = hashes
        return padded

    def window(self, position: int, size: int) -> tuple[int, range]:
        """Return a window's text index and word range, empty if it overruns the padding."""
        text_idx = int(np.searchsorted(self.firsts, position, "right")) - 1
        if position + size > self.firsts[text_idx + 1]:
            return text_idx, range(0)
        start = position - self.firsts[text_idx] - self.margins[text_idx]
        num_words = self.words.firsts[text_idx + 1] - self.words.firsts[text_idx]
        return text_idx, range(max(start, 0), min(start + size, num_words))


@dataclass(frozen=True)
class _BenchmarkBatch:
    """A batch of benchmark items, broadcast as raw text and indexed lazily on the executors."""

    ids: list[int | None]
    texts: list[str]
    search: LeakSearchConfig

    @cached_property
    def _words(self) -> TokenizedTexts:
        return TokenizedTexts.of(fold(pa.array(self.texts, pa.string())))

    @cached_property
    def _indexes(
        self,
    ) -> dict[tuple[int, np.dtype], dict[int, tuple[np.ndarray, HammingIndex]]]:
        """Items and their Hamming index, keyed by (n-gram size, counter dtype), then feature count."""
        items_by_shape = defaultdict(list)
        for item_idx in np.flatnonzero(self._words.counts):
            start, end = self._words.firsts[item_idx : item_idx + 2].tolist()
            ngram_size, length = _fingerprint_shape(end - start)
            features = window_hashes(self._words.hashes[start:end], ngram_size)
            prefix_sums = _BitPrefixSums(features, np.min_scalar_type(length))
            items_by_shape[ngram_size, length].append(
                (item_idx, prefix_sums.simhashes(length, 1)[0])
            )
        indexes = defaultdict(dict)
        for (ngram_size, length), entries in items_by_shape.items():
            items, fingerprints = map(np.array, zip(*entries))
            index = HammingIndex(fingerprints, self.search.radius)
            indexes[ngram_size, np.min_scalar_type(length)][length] = items, index
        return indexes

    def _candidates(self, padded: _PaddedTexts) -> Iterator[tuple[int, int]]:
        """Yield (window position, item index) pairs within the radius, in text order per item."""
        for (ngram_size, counter_dtype), by_length in self._indexes.items():
            features = padded.features(ngram_size)
            max_length = max(by_length)
            batch_size = max(_WINDOW_BATCH_SIZE, max_length)
            hits_by_length = defaultdict(list)
            for offset in range(0, len(features), batch_size):
                prefix_sums = _BitPrefixSums(
                    features[offset : offset + batch_size + max_length], counter_dtype
                )
                for length, (_, index) in by_length.items():
                    fingerprints = prefix_sums.simhashes(length, batch_size)
                    windows = index.listed(fingerprints)
                    hits_by_length[length].append(
                        (offset + windows, fingerprints[windows])
                    )
            for length, hits in hits_by_length.items():
                items, index = by_length[length]
                starts, fingerprints = map(np.concatenate, zip(*hits))
                for offset in range(0, len(starts), _WINDOW_BATCH_SIZE):
                    windows, stored_idx = index.near(
                        fingerprints[offset : offset + _WINDOW_BATCH_SIZE]
                    )
                    pairs = zip(
                        starts[offset + windows].tolist(), items[stored_idx].tolist()
                    )
                    yield from dict.fromkeys(pairs)

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the best-matching window for every leaked item in each text."""
        normalized = fold(texts)
        words = TokenizedTexts.of(normalized)
        item_sizes = self._words.counts
        padded = _PaddedTexts.of(
            words, ceil(item_sizes.max(initial=0) * (1 - self.search.min_similarity))
        )
        best_matches: dict[int, dict[int, tuple[float, range]]] = defaultdict(dict)
        for position, item_idx in self._candidates(padded):
            text_idx, word_range = padded.window(position, item_sizes[item_idx])
            best_similarity, _ = best_matches[text_idx].get(item_idx, (0.0, None))
            if word_range and best_similarity < 1:
                item_words = self._words.between(
                    *self._words.firsts[item_idx : item_idx + 2]
                )
                offset = words.firsts[text_idx]
                window = words.between(
                    offset + word_range.start, offset + word_range.stop
                )
                similarity = shingle_similarity(
                    window, item_words, self.search.shingle_words
                )
                if (
                    similarity > best_similarity
                    and similarity >= self.search.min_similarity
                ):
                    best_matches[text_idx][item_idx] = similarity, word_range

        def build_records(text_idx: int) -> list[tuple]:
            spans = (
                word_spans(normalized[text_idx].as_py())
                if best_matches[text_idx]
                else []
            )
            return [
                (
                    self.ids[item_idx],
                    similarity,
                    spans[word_range[0]][0],
                    spans[word_range[-1]][1],
                )
                for item_idx, (similarity, word_range) in best_matches[text_idx].items()
            ]

        return [build_records(text_idx) for text_idx in range(len(texts))]


def _leak_columns(
    benchmark: DataFrame, text: Column, config: LeakSearchConfig
) -> Iterator[Column]:
    """Return one array column per benchmark batch, listing the items leaked in ``text``."""
    spark = benchmark.sparkSession
    items = snapshot(
        benchmark.select(
            col("item_id").cast("long"), text_or_empty("text").alias("text")
        ).distinct()
    )
    num_batches = ceil(
        max(items.count / config.batch_items, items.size / config.batch_bytes, 1)
    )

    def build_leak_column(batch_idx: int) -> Column:
        table = items.rows.where(
            pmod(xxhash64("item_id", "text"), num_batches) == batch_idx
        ).toArrow()
        batch = _BenchmarkBatch(
            table["item_id"].to_pylist(), table["text"].to_pylist(), config
        )
        broadcast_batch = spark.sparkContext.broadcast(batch)
        return sliced_udf(
            spark, lambda texts: broadcast_batch.value.leaks(texts), _LEAKS_SCHEMA
        )(text)

    return map(build_leak_column, range(num_batches))


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document and leaked item of ``benchmark`` (``item_id``, ``text``).

    The output has the document id, ``item_id``, and the ``similarity`` and character range
    (``span_start``, ``span_end``) of the best window; ties go to the earliest. Case, punctuation
    and whitespace are ignored. Exact copies are always found; an edited copy is missed if its
    fingerprint falls outside the radius. Documents are not shuffled.

    Windows may extend past either end of a document, so a truncated item is scored on the part
    that remains. Null and empty texts never match. Items without words are ignored, duplicate
    items count once, and an item shorter than a shingle must match in full. Documents are not
    deduplicated, and ids may be null.
    """
    leak_columns = _leak_columns(benchmark, text_or_empty(text_column), config)
    leak_dfs = (
        documents.select(column(id_column), inline(leaks)) for leaks in leak_columns
    )
    return reduce(lambda left, right: left.union(right), leak_dfs)


def drop_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    *,
    text_column: str = "text",
) -> DataFrame:
    """Drop the documents flagged by ``find_leaks`` and return the other rows unchanged.

    Remaining rows are materialized between benchmark batches, so a task holds only one batch.
    """
    for batch_idx, leaks in enumerate(
        _leak_columns(benchmark, text_or_empty(text_column), config)
    ):
        documents = (snapshot(documents).rows if batch_idx else documents).where(
            F.size(leaks) == 0
        )
    return documents
