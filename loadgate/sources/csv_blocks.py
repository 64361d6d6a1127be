"""Parse CSV files of any size in parallel, using the blocks (file splits) that Spark creates.

A task that starts mid-file cannot know whether it is inside a quoted cell, so parsing takes two
passes. The first summarises each block for both quote states. Chaining a file's summaries, one
small row per block, gives each block its header, its first record number and any partial record
carried over from earlier blocks. The second pass then parses each block without shuffling lines.
Single-block files skip the first pass. File size affects only the task count, never the output.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, chain, groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema

from loadgate.operators.joins import fits_broadcast, lookup
from loadgate.sources.csv_grammar import Grammar, summarise_both_quote_states
from loadgate.sources.scratch import SizedDataFrame, snapshot
from loadgate.sources.workers import ship_library

# Options that Spark's text source needs to produce the lines this module parses.
TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}

_BLOCK_KEYS = ["file_path", "block_start", "block_length"]
_FIRST_LINE_KEYS = [*_BLOCK_KEYS, "line_no"]
_KEY_TYPES = dict.fromkeys(_FIRST_LINE_KEYS, pa.int64()) | {"file_path": pa.string()}
_PARSE_RESULT_TYPE = pa.struct(
    {
        "records": pa.int64(),
        "head": pa.string(),
        "tail": pa.string(),
        "ends_in_quotes": pa.bool_(),
    }
)
_SUMMARY_SCHEMA = pa.schema(
    _KEY_TYPES | {"bytes": pa.int64(), "readings": pa.list_(_PARSE_RESULT_TYPE)}
)
_CONTEXT_TYPE = pa.struct(
    {
        "header": pa.string(),
        "unfinished": pa.string(),
        "records_before": pa.int64(),
        "bytes_before": pa.int64(),
        "records": pa.int64(),
    }
)
_CONTEXT_SCHEMA = pa.schema(
    _KEY_TYPES | {"lacks_text": pa.bool_(), "context": _CONTEXT_TYPE}
)
_WHOLE_FILE_CONTEXT = dict(zip(_CONTEXT_TYPE.names, ("", "", 0, 0, None)))
_RECORD_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "record_no": pa.int64(),
        "header": pa.list_(pa.string()),
        "cells": pa.list_(pa.string()),
        "written": pa.string(),
    }
)

# With the wrong initial quote state, a whole block can parse as one cell, so text over this limit
# is fetched only once it is known to be needed.
_SHORT_TEXT = 1 << 20
_RECORDS_PER_BATCH = 2048


def number_lines(text_scan: DataFrame) -> DataFrame:
    """Select lines and block metadata from a batch or streaming scan that uses ``TEXT_OPTIONS``."""
    return text_scan.select(
        "_metadata.file_path",
        "_metadata.file_size",
        col("_metadata.file_block_start").alias("block_start"),
        col("_metadata.file_block_length").alias("block_length"),
        col("value").cast("binary").alias("line"),
    )


def _iter_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, Iterator[bytes]]]:
    """Yield each block's first row and its bytes in chunks of complete lines."""

    def iter_chunks() -> Iterator[tuple[dict, bytes]]:
        for batch in filter(len, batches):
            key_changes = [
                pc.not_equal(batch[name][1:], batch[name][:-1]) for name in _BLOCK_KEYS
            ]
            block_starts = np.flatnonzero(np.any(key_changes, axis=0)) + 1
            for start, stop in pairwise([0, *block_starts, len(batch)]):
                (first_row,) = batch.slice(start, 1).to_pylist()
                lines = batch["line"][start:stop].to_numpy(zero_copy_only=False)
                yield first_row, b"\n".join([*lines, b""])

    for _, block in groupby(
        iter_chunks(), lambda chunk: itemgetter(*_BLOCK_KEYS)(chunk[0])
    ):
        first_row, data = next(block)
        yield first_row, chain([data], (data for _, data in block))


class _BlockDecoder:
    """Decodes a block's chunks of lines and counts their bytes.

    Spark's reader drops the byte-order mark and does not report whether the file ends in a newline.
    If ``file_size`` is given, it is compared with the byte count to detect a missing final newline.
    """

    def __init__(
        self, chunks: Iterable[bytes], bytes_before: int = 0, file_size: int = -1
    ) -> None:
        self.bytes = bytes_before
        self._runs, self._file_size = chunks, file_size

    def __iter__(self) -> Iterator[str]:
        for chunk, next_chunk in pairwise(chain(self._runs, [None])):
            self.bytes += len(chunk)
            if next_chunk is None and self._file_size in (
                self.bytes - 1,
                self.bytes + 2,
            ):
                chunk = chunk[:-1]
            yield chunk.decode(errors="replace")


def _summarise_blocks(
    batches: Iterable[pa.RecordBatch], grammar: Grammar, limit: int
) -> Iterator[pa.RecordBatch]:
    for first_row, chunks in _iter_blocks(batches):
        decoder = _BlockDecoder(chunks)
        summary = {
            "readings": summarise_both_quote_states(decoder, grammar, limit),
            "bytes": decoder.bytes,
        }
        yield pa.RecordBatch.from_pylist([first_row | summary], _SUMMARY_SCHEMA)


def _chain_summaries(summaries: pa.Table) -> pa.Table:
    """Propagate parser state across a file's blocks. The last block gets all remaining records."""
    blocks = summaries.sort_by("block_start").to_pylist()
    context = dict(_WHOLE_FILE_CONTEXT)
    in_quotes = False
    for block in blocks:
        result = block["readings"][in_quotes]
        record_count = result["records"]
        tail = result["tail"]
        in_quotes = result["ends_in_quotes"]
        head = "" if context["records_before"] else result["head"]
        block["context"] = context | {
            "records": None if block is blocks[-1] else record_count
        }
        block["lacks_text"] = None in (head, tail)
        if head:
            context["header"] = context["unfinished"] + head
        context["unfinished"] = ("" if record_count else context["unfinished"]) + (
            tail or ""
        )
        context["records_before"] += record_count
        context["bytes_before"] += block["bytes"]
    return pa.Table.from_pylist(blocks, _CONTEXT_SCHEMA)


def _build_block_contexts(lines_df: DataFrame, grammar: Grammar) -> SizedDataFrame:
    """Build the context needed to parse each block of a multi-block file independently."""

    def build_summaries(df: DataFrame, limit: int) -> DataFrame:
        summarise = partial(_summarise_blocks, grammar=grammar, limit=limit)
        return df.mapInArrow(summarise, from_arrow_schema(_SUMMARY_SCHEMA))

    def resolve_contexts(df: DataFrame) -> SizedDataFrame:
        by_file = df.groupBy("file_path")
        return snapshot(
            by_file.applyInArrow(_chain_summaries, from_arrow_schema(_CONTEXT_SCHEMA))
        )

    summaries_df = build_summaries(
        lines_df.where("block_length < file_size"), _SHORT_TEXT
    )
    contexts = resolve_contexts(summaries_df)
    incomplete_df = contexts.rows.where("lacks_text").select(*_BLOCK_KEYS)
    if incomplete_df.isEmpty():
        return contexts
    rescan_df = _join_preserving_order(
        lines_df, contexts.bounding(incomplete_df), _BLOCK_KEYS, "left_semi"
    )
    return resolve_contexts(
        summaries_df.join(incomplete_df, _BLOCK_KEYS, "left_anti").union(
            build_summaries(rescan_df, sys.maxsize)
        )
    )


def _join_preserving_order(
    lines_df: DataFrame, blocks: SizedDataFrame, on: list[str], how: str
) -> DataFrame:
    """Join lines to blocks, shuffling and re-sorting only if the blocks cannot be broadcast."""
    joined_df = lookup(lines_df, blocks, on, how)
    if fits_broadcast(blocks):
        return joined_df
    return joined_df.repartition(*_BLOCK_KEYS).sortWithinPartitions(*_FIRST_LINE_KEYS)


def _parse_batches(
    batches: Iterable[pa.RecordBatch], grammar: Grammar, as_written: bool
) -> Iterator[pa.RecordBatch]:
    for first_row, chunks in _iter_blocks(batches):
        path = first_row["file_path"]
        context = first_row.get("context") or _WHOLE_FILE_CONTEXT
        if first_row["block_start"] and context is _WHOLE_FILE_CONTEXT:
            raise RuntimeError(
                f"Spark has cut {path} into other blocks than before; run again"
            )
        header, _ = next(grammar.records([context["header"]]), (None, None))
        decoder = _BlockDecoder(chunks, context["bytes_before"], first_row["file_size"])
        records = islice(
            grammar.records(chain([context["unfinished"]], decoder)), context["records"]
        )
        record_no = context["records_before"]
        for batch in batched(records, _RECORDS_PER_BATCH):
            cells, raw_texts = zip(*batch)
            header, count = header or cells[0], len(batch)
            columns = [
                pa.repeat(path, count),
                np.arange(record_no, record_no + count),
                pa.repeat(pa.scalar(header), count),
                cells,
                raw_texts if as_written else pa.nulls(count, pa.string()),
            ]
            yield pa.record_batch(columns, _RECORD_SCHEMA)
            record_no += count


def _parse_blocks(lines_df: DataFrame, grammar: Grammar, as_written: bool) -> DataFrame:
    ship_library(lines_df.sparkSession)
    parse = partial(_parse_batches, grammar=grammar, as_written=as_written)
    return lines_df.mapInArrow(parse, from_arrow_schema(_RECORD_SCHEMA))


def parse_lines(
    lines_df: DataFrame, grammar: Grammar = Grammar(), as_written: bool = False
) -> DataFrame:
    """Parse ``number_lines`` output into ``file_path``, ``record_no``, ``header`` and ``cells``.

    Record 0 is the file's header. If ``as_written`` is set, ``written`` holds the raw record text.
    """
    ship_library(lines_df.sparkSession)
    lines_df = lines_df.withColumn("line_no", monotonically_increasing_id())
    with_context_df = _join_preserving_order(
        lines_df, _build_block_contexts(lines_df, grammar), _FIRST_LINE_KEYS, "left"
    )
    return _parse_blocks(with_context_df, grammar, as_written)


def _max_unsplit_file_size(text_scan: DataFrame) -> int:
    """Return the size in bytes up to which Spark will not split a file.

    Spark uses splits smaller than ``maxPartitionBytes`` only to give each core a task.
    """
    spark = text_scan.sparkSession
    sql_conf = spark._jsparkSession.sessionState().conf()
    max_bytes = sql_conf.filesMaxPartitionBytes()
    open_cost = sql_conf.filesOpenCostInBytes()
    min_partitions = spark.conf.get("spark.sql.files.minPartitionNum", None)
    min_partitions = int(
        min_partitions or spark._jsparkSession.leafNodeDefaultParallelism()
    )
    num_partitions = text_scan.where(
        col("_metadata.file_size") <= max_bytes
    ).rdd.getNumPartitions()
    return (
        max_bytes if num_partitions > 4 * min_partitions else min(max_bytes, open_cost)
    )


def scan_records(
    text_scan: DataFrame, grammar: Grammar = Grammar(), as_written: bool = False
) -> DataFrame:
    """Parse a batch scan like ``parse_lines``. Files too small to be split are read only once."""
    may_be_split = col("_metadata.file_size") > _max_unsplit_file_size(text_scan)
    large_files_df = text_scan.where(may_be_split)
    records_df = _parse_blocks(
        number_lines(text_scan.where(~may_be_split)), grammar, as_written
    )
    if large_files_df.rdd.getNumPartitions() == 0:
        return records_df
    return records_df.union(
        parse_lines(number_lines(large_files_df), grammar, as_written)
    )
