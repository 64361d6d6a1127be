"""Remove passages duplicated from earlier documents, using super-k-mer partitioning.

Shuffling every k-word window would shuffle k times the corpus size. Instead, each window is
bucketed by its minimiser, the short n-gram in it with the smallest hash. Identical windows have the
same minimiser and therefore the same bucket. Adjacent windows usually share a minimiser and are
shuffled as one string, a super-k-mer, which reduces the shuffle to about three times the corpus
size. Each bucket sorts its windows and compares them word by word, so the result is exact.

Sampling detects two sources of bucket skew. Windows with a hot minimiser are bucketed by their own
hash instead. Duplicates of a very frequent window cannot be spread that way, so the smallest
sampled id containing it is broadcast, and later occurrences are resolved map-side.

Throughout this module, the ``owner`` of a window or span is the id of its document.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from hashlib import sha256
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_set,
    desc,
    greatest,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    zeroifnull,
)
from xxhash import xxh3_64_intdigest

from loadgate.functions.text import column, unique_column_name
from loadgate.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    runs,
    mix64,
    window_hashes,
    window_minima,
)
from loadgate.llm.columns import text_or_empty, with_struct_fields
from loadgate.llm.packing import TextCompressor, pack_integers, unpack_integers
from loadgate.llm.tasks import (
    map_batches,
    map_groups,
    shuffle_partitions,
    sliced_udf,
    iter_slices,
)
from loadgate.llm.words import TokenizedTexts, is_word_byte
from loadgate.sources.scratch import snapshot

# A range of words to remove. The checksum of those words disambiguates rows that share an id.
_SPAN_SCHEMA = "owner long, start long, length long, checksum long"
# Each row holds either a span or all super-k-mers from one input slice for one bucket.
_SEGMENT_SCHEMA = f"bucket long, {_SPAN_SCHEMA}, places binary, words binary"
_OCCURRENCE_SCHEMA = "hash long, digest binary, owner long, copies long"
_RESULT_SCHEMA = "n_words long, n_removed long, kept_text string"

_SLICE_BYTES = 4 << 20
_SLICE_ROWS = 1 << 16
_SAMPLED_SHARE = 0.01
_MIN_HOT_COUNT = 64
_MAX_HOT_MINIMISERS = 1 << 20
_MAX_FREQUENT_WINDOWS = 1 << 19
# Prime, so that ids with any stride are spread over the whole bitmap.
_BITMAP_WORDS = 1_048_573


@dataclass(frozen=True)
class _Windows:
    """Sliding windows of ``size`` words, each stored as a start word index and a text index."""

    words: TokenizedTexts
    size: int
    starts: np.ndarray
    texts: np.ndarray

    @classmethod
    def of(cls, words: TokenizedTexts, size: int) -> Self:
        counts = np.maximum(words.counts - size + 1, 0)
        text_indices = np.repeat(np.arange(len(counts)), counts)
        return cls(words, size, concat_ranges(words.firsts[:-1], counts), text_indices)

    def where(self, selection: np.ndarray) -> Self:
        return replace(self, starts=self.starts[selection], texts=self.texts[selection])

    def stretches(self, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and word count of each run of adjacent windows with equal keys."""
        run_starts, counts = runs(
            self.starts - np.arange(len(self.starts)), self.texts, *keys
        )
        return run_starts, counts + self.size - 1

    def positions(self, windows: np.ndarray) -> np.ndarray:
        """Return the word offset of each given window within its text."""
        return self.starts[windows] - self.words.firsts[self.texts[windows]]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each window that is stable across tasks."""
        return window_hashes(self.words.hashes, self.size)[self.starts]

    def digests(self) -> np.ndarray:
        """Return the SHA-256 digest of each window's words."""
        data = memoryview(self.words.data)
        offsets = self.words.offsets
        bounds = zip(
            offsets[self.starts].tolist(), offsets[self.starts + self.size].tolist()
        )
        return np.array(
            [sha256(data[start:stop]).digest() for start, stop in bounds], object
        )

    def seen_earlier(self, doc_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the windows that also occur in a document with a smaller id.

        Windows are sorted by hash, then compared word by word with the first window in their
        run. Mismatches are retried in the next pass, so hash collisions do not affect the result.
        """
        codes = self.words.codes()
        window_doc_ids = doc_ids[self.texts]
        hashes = window_hashes(mix64(codes), self.size)[self.starts]
        is_duplicate = np.zeros(len(hashes), bool)
        pending = np.argsort(hashes)
        while len(pending):
            _, counts = runs(hashes[pending])
            pending = pending[np.repeat(counts > 1, counts)]
            counts = counts[counts > 1]
            run_starts = lengths_to_offsets(counts)[:-1]
            starts = self.starts[pending]
            head_starts = np.repeat(starts[run_starts], counts)
            is_match = np.ones(len(pending), bool)
            for offset in range(self.size):
                is_match &= codes[starts + offset] == codes[head_starts + offset]
            matched_ids = np.where(
                is_match, window_doc_ids[pending], np.iinfo(np.int64).max
            )
            min_ids = np.repeat(np.minimum.reduceat(matched_ids, run_starts), counts)
            is_duplicate[pending] = is_match & (matched_ids > min_ids)
            pending = pending[~is_match]
        return is_duplicate

    def spans(self, doc_ids: np.ndarray, text_starts: np.ndarray) -> dict:
        """Merge adjacent windows into spans, given each text's document id and word offset."""
        run_starts, lengths = self.stretches()
        text_indices = self.texts[run_starts]
        starts = self.starts[run_starts]
        data = memoryview(self.words.data)
        offsets = self.words.offsets
        bounds = zip(offsets[starts].tolist(), (offsets[starts + lengths] - 1).tolist())
        return {
            "owner": doc_ids[text_indices],
            "start": text_starts[text_indices] + self.positions(run_starts),
            "length": lengths,
            "checksum": np.array(
                [_checksum(data[start:stop]) for start, stop in bounds], np.int64
            ),
        }


def _checksum(words: bytes | memoryview) -> int:
    return xxh3_64_intdigest(words) >> 1


@dataclass(frozen=True)
class _FrequentWindows:
    """Frequent windows sorted by hash, each with its digest and a containing document's id."""

    hashes: np.ndarray
    digests: np.ndarray
    owners: np.ndarray

    def precede(self, windows: _Windows, doc_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the windows known to also occur in a document with a smaller id."""
        hashes = windows.hashes().view(np.int64)
        indices = np.searchsorted(self.hashes[:-1], hashes)
        mask = (self.hashes[indices] == hashes) & (
            self.owners[indices] < doc_ids[windows.texts]
        )
        mask[mask] = windows.where(mask).digests() == self.digests[indices[mask]]
        return mask


@dataclass(frozen=True)
class _Partitioner:
    """Assigns identical windows to the same bucket, regardless of where they occur."""

    window_words: int
    minimiser_words: int
    buckets: int
    hot_minimisers: np.ndarray
    packer: TextCompressor
    witnesses: _FrequentWindows | None = None

    def _slices(self, batch: pa.RecordBatch) -> Iterator[tuple[_Windows, np.ndarray]]:
        """Yield the windows and document ids of each slice.

        Consecutive duplicate rows are skipped because the first row's spans also apply to them.
        """
        differs = pc.or_(
            *(pc.not_equal(values[1:], values[:-1]) for values in batch.columns)
        )
        if differs.false_count:
            batch = batch.filter(np.append(True, differs))
        for row_slice in iter_slices(batch["text"], _SLICE_BYTES, _SLICE_ROWS):
            windows = _Windows.of(
                TokenizedTexts.of(batch["text"][row_slice]), self.window_words
            )
            yield windows, batch["owner"][row_slice].to_numpy()

    def _minimisers(self, windows: _Windows) -> np.ndarray:
        hashes = window_hashes(windows.words.hashes, self.minimiser_words)
        return window_minima(hashes, self.window_words - self.minimiser_words + 1)[
            windows.starts
        ]

    def _bucket_of(self, keys: np.ndarray) -> np.ndarray:
        return (mix64(keys) % np.uint64(self.buckets)).astype(np.int64)

    def count_minimisers(self, batch: pa.RecordBatch) -> Iterator[dict]:
        for windows, _ in self._slices(batch):
            minimisers, counts = np.unique(
                self._minimisers(windows), return_counts=True
            )
            yield {"minimiser": minimisers.view(np.int64), "windows": counts}

    def sight_hot_windows(self, batch: pa.RecordBatch) -> Iterator[dict]:
        """Yield the smallest document id and count of each hot-minimiser window, per slice."""
        for windows, doc_ids in self._slices(batch):
            hot_windows = windows.where(
                np.isin(self._minimisers(windows), self.hot_minimisers)
            )
            hashes = hot_windows.hashes().view(np.int64)
            order = np.lexsort((doc_ids[hot_windows.texts], hashes))
            run_starts, counts = runs(hashes[order])
            earliest = hot_windows.where(order[run_starts])
            yield {
                "hash": hashes[order[run_starts]],
                "digest": earliest.digests(),
                "owner": doc_ids[earliest.texts],
                "copies": counts,
            }

    def parcels(self, batch: pa.RecordBatch) -> Iterator[dict]:
        """Deduplicate each slice map-side, so only a window's first occurrence is shuffled."""
        for windows, doc_ids in self._slices(batch):
            is_duplicate = windows.seen_earlier(doc_ids)
            if self.witnesses:
                is_duplicate[~is_duplicate] = self.witnesses.precede(
                    windows.where(~is_duplicate), doc_ids
                )
            resolved = windows.where(is_duplicate).spans(
                doc_ids, np.zeros_like(doc_ids)
            )
            yield {
                "bucket": self._bucket_of(resolved["owner"] + resolved["checksum"]),
                **resolved,
            }
            yield self._super_kmers(windows.where(~is_duplicate), doc_ids)

    def _super_kmers(self, windows: _Windows, doc_ids: np.ndarray) -> dict:
        keys = self._minimisers(windows)
        run_starts, counts = runs(keys)
        is_hot = np.repeat(np.isin(keys[run_starts], self.hot_minimisers), counts)
        keys[is_hot] = windows.where(is_hot).hashes()

        run_starts, lengths = windows.stretches(keys)
        buckets = self._bucket_of(keys[run_starts])
        order = np.argsort(buckets, kind="stable")
        run_starts = run_starts[order]
        lengths = lengths[order]
        buckets = buckets[order]
        locations = np.stack(
            [
                doc_ids[windows.texts[run_starts]],
                windows.positions(run_starts),
                lengths,
            ],
            1,
        )
        data, offsets = windows.words.passages(windows.starts[run_starts], lengths)

        starts, counts = runs(buckets)
        bounds = list(zip(starts.tolist(), (starts + counts).tolist()))
        return {
            "bucket": buckets[starts],
            "places": pack_integers(locations, bounds),
            "words": self.packer.pack(data[offsets[a] : offsets[b]] for a, b in bounds),
        }


def _find_repeats_in_bucket(
    segments: pa.Table, window_words: int, compressor: TextCompressor
) -> pa.Table:
    resolved = segments.filter(segments["words"].is_null()).drop_columns(
        ["bucket", "places", "words"]
    )
    packed = segments.filter(segments["words"].is_valid())
    if not packed.num_rows:
        return resolved
    doc_ids, starts, lengths = unpack_integers(
        packed["places"].to_pylist(), columns=3
    ).T
    words = TokenizedTexts(
        compressor.unpack(packed["words"].to_pylist()), lengths_to_offsets(lengths)
    )
    windows = _Windows.of(words, window_words)
    repeated_spans = windows.where(windows.seen_earlier(doc_ids)).spans(doc_ids, starts)
    return pa.concat_tables([resolved, pa.table(repeated_spans, resolved.schema)])


def _find_hot_minimisers(sample: DataFrame, partitioner: _Partitioner) -> np.ndarray:
    """Find the minimisers estimated from the sample to fill at least half a bucket each.

    Their windows are distributed across all buckets by window hash. Sampling only affects where
    windows are compared, not whether they are compared.
    """
    partial = map_batches(
        sample, partitioner.count_minimisers, "minimiser long, windows long"
    )
    counts = snapshot(
        partial.groupBy("minimiser").agg(F.sum("windows").alias("windows"))
    ).rows
    half_bucket = counts.agg(F.sum("windows") / (2 * partitioner.buckets)).scalar()
    hot_keys = counts.where(
        col("windows") >= greatest(half_bucket, lit(_MIN_HOT_COUNT))
    )
    top_keys = hot_keys.orderBy(desc("windows")).limit(_MAX_HOT_MINIMISERS).toArrow()
    return top_keys["minimiser"].to_numpy().view(np.uint64)


def _find_frequent_windows(
    sample: DataFrame, partitioner: _Partitioner
) -> _FrequentWindows | None:
    """Find the most frequent hot-minimiser windows and the smallest sampled document id of each.

    However frequent a window is, only about ``1 / _SAMPLED_SHARE`` documents containing it have a
    smaller id. Those occurrences are still compared in the window's bucket, like any other window.
    """
    if not len(partitioner.hot_minimisers):
        return None
    top_windows = (
        map_batches(sample, partitioner.sight_hot_windows, _OCCURRENCE_SCHEMA)
        .groupBy("hash", "digest")
        .agg(F.min("owner").alias("owner"), F.sum("copies").alias("copies"))
        .where(col("copies") >= _MIN_HOT_COUNT)
        .orderBy(desc("copies"))
        .limit(_MAX_FREQUENT_WINDOWS)
        .toArrow()
        .sort_by("hash")
    )
    columns = (top_windows[name].to_numpy() for name in ("hash", "digest", "owner"))
    return _FrequentWindows(*columns) if top_windows.num_rows else None


def _find_repeated_spans(
    texts: DataFrame, window_words: int, minimiser_words: int, bucket_bytes: int
) -> DataFrame:
    spark = texts.sparkSession
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = max(total_bytes // bucket_bytes, 4 * shuffle_partitions(spark))
    sample = texts.sample(fraction=_SAMPLED_SHARE, seed=0)
    compressor = TextCompressor.fitted_to(sample)
    unsalted = _Partitioner(
        window_words, minimiser_words, num_buckets, np.empty(0, np.uint64), compressor
    )
    salted = replace(unsalted, hot_minimisers=_find_hot_minimisers(sample, unsalted))
    partitioner_bc = spark.sparkContext.broadcast(
        replace(salted, witnesses=_find_frequent_windows(sample, salted))
    )

    def find_repeats(segments: pa.Table) -> pa.Table:
        return _find_repeats_in_bucket(
            segments, window_words, partitioner_bc.value.packer
        )

    # Sort so that a retried task produces the same slices and the same shuffle output.
    sorted_texts = texts.sortWithinPartitions("owner", "text")
    segments = map_batches(
        sorted_texts, lambda batch: partitioner_bc.value.parcels(batch), _SEGMENT_SCHEMA
    )
    return map_groups(segments, "bucket", find_repeats, _SPAN_SCHEMA)


def _with_spans(
    documents: DataFrame, owner: Column, repeated_spans: DataFrame, name: str
) -> DataFrame:
    """Add each row's spans (null if none), shuffling only the rows that may have spans.

    A fixed-size bitmap prefilters the join. Its false positive rate rises as more bits are set.
    """
    key, slot_col, bits_col = (
        unique_column_name(base, documents) for base in ("owner", "word", "bits")
    )
    grouped = (
        repeated_spans.withColumnRenamed("owner", key).repartition(key).groupBy(key)
    )
    spans = snapshot(
        grouped.agg(collect_set(struct("start", "length", "checksum")).alias(name))
    )

    def get_bitmap_position(ids: Column) -> tuple[Column, Column]:
        mask = call_function(
            "shiftleft", lit(1).cast("long"), ids.bitwiseAND(63).cast("int")
        )
        return pmod(shiftright(ids, 6), _BITMAP_WORDS), mask

    slot, mask = get_bitmap_position(col(key))
    bitmap = spans.rows.groupBy(slot.alias(slot_col)).agg(bit_or(mask).alias(bits_col))
    slot, mask = get_bitmap_position(owner)
    with_bitmap = documents.join(broadcast(bitmap), slot == col(slot_col), "left")
    may_have_spans = zeroifnull(col(bits_col).bitwiseAND(mask)) != 0
    joined = with_bitmap.where(may_have_spans).join(
        spans.rows, owner == col(key), "left"
    )
    unmatched = with_bitmap.where(~may_have_spans)
    return joined.unionByName(unmatched, allowMissingColumns=True).drop(
        key, slot_col, bits_col
    )


def _remove_spans(text: bytes, spans: pa.ListScalar) -> tuple[int, int, str]:
    words = text.split()
    if not spans.is_valid:
        return len(words), 0, text.decode()
    is_removed = np.zeros(len(words), bool)
    for start, length, checksum in zip(
        *(f.to_numpy().tolist() for f in spans.values.flatten())
    ):
        if _checksum(b" ".join(words[start : start + length])) == checksum:
            is_removed[start : start + length] = True
    data = np.frombuffer(text, np.uint8)
    word_numbers = np.cumsum(np.diff(is_word_byte(data).view(np.int8), prepend=0) > 0)
    remaining_bytes = data[np.append(True, ~is_removed)[word_numbers]]
    return len(words), int(is_removed.sum()), remaining_bytes.tobytes().decode()


def remove_repeated_passages(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    window_words: int = 13,
    minimiser_words: int = 4,
    bucket_bytes: int = 4 << 20,
) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept_text`` to every row; ids must be integers.

    Text is split on ASCII whitespace and compared without normalization. A word and its trailing
    whitespace are removed if it falls in a window of ``window_words`` words that also occurs in a
    document with a smaller id. Windows are matched against the original input, before any
    removal. Each task sorts the windows of about ``bucket_bytes`` of input at a time.

    Null text is treated as empty, and text shorter than a window is unchanged. Duplicates within
    a document or between rows with the same id are kept. Rows with a null id are excluded from
    matching and keep all their words.
    """
    if not 1 <= minimiser_words <= window_words:
        raise ValueError("a minimiser needs at least one word and at most a window's")
    doc_id = column(id_column).cast("long")
    text = text_or_empty(text_column)
    texts = documents.select(doc_id.alias("owner"), text.alias("text")).dropna(
        subset="owner"
    )
    repeated_spans = _find_repeated_spans(
        texts, window_words, minimiser_words, bucket_bytes
    )

    def remove_spans_batch(
        texts: pa.Array, spans: pa.Array
    ) -> list[tuple[int, int, str]]:
        return list(
            map(_remove_spans, texts.cast(pa.large_binary()).to_pylist(), spans)
        )

    spans_col = unique_column_name("spans", documents)
    remove_spans_udf = sliced_udf(
        documents.sparkSession, remove_spans_batch, _RESULT_SCHEMA
    )
    return with_struct_fields(
        _with_spans(documents, doc_id, repeated_spans, spans_col),
        remove_spans_udf(text, spans_col),
    ).drop(spans_col)
