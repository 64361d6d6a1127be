"""Read uploaded files from a folder or a table, parsing each file independently."""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    posexplode_outer,
    sha2,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    when,
    xxhash64,
)

from loadgate.functions import csv_text, json_text
from loadgate.operators.joins import lookup
from loadgate.sources.csv_files import (
    drop_header_records,
    cells_by_header,
    read_records,
    source_path,
)
from loadgate.sources.csv_grammar import Grammar
from loadgate.sources.listing import list_files
from loadgate.sources.location import Location
from loadgate.sources.scratch import SizedDataFrame, measure_size, scratch_path

_FILE_COLUMNS = ["file_id", "source_file", "arrived_at"]
_RECORD_COLUMNS = [*_FILE_COLUMNS, "header", "record_no", "cells"]


class Uploads(Protocol):
    """Uploaded CSV files. Records end with LF or CRLF; CRLF inside a cell is normalised to LF.

    If given, ``selected_files`` holds the ``file_id`` and ``arrived_at`` of the files to read.
    """

    files: DataFrame
    """One row per file, including empty files: ``file_id``, ``source_file`` and ``arrived_at``."""

    def records(self, selected_files: SizedDataFrame | None = None) -> DataFrame:
        """Return data records: the ``files`` columns, ``header``, ``record_no`` and ``cells``."""

    def digests(self, selected_files: SizedDataFrame) -> DataFrame:
        """Return the ``files`` rows with a content hash in ``digest``; null for failed uploads."""


def _arrival_pushdown_filter(
    arrival_column: str, selected_files: SizedDataFrame
) -> Column:
    """Build a lower bound on arrival time that is pushed down to the scan to skip older files."""
    (min_arrival_micros,) = selected_files.rows.agg(
        unix_micros(F.min("arrived_at"))
    ).first()
    return col(arrival_column) >= timestamp_micros(
        lit(min_arrival_micros).cast("bigint")
    )


def _filter_by_file_ids(rows: DataFrame, files: SizedDataFrame) -> DataFrame:
    return lookup(
        rows, files.bounding(files.rows.select("file_id")), ["file_id"], "left_semi"
    )


class UploadTable:
    """Uploads stored one per row, with the file content in ``csv_text`` (null on failure)."""

    def __init__(self, rows: DataFrame) -> None:
        self._rows = rows
        self.files = rows.select(*_FILE_COLUMNS)

    def _open(self, selected_files: SizedDataFrame | None) -> DataFrame:
        if selected_files is None:
            return self._rows
        return _filter_by_file_ids(
            self._rows.where(_arrival_pushdown_filter("arrived_at", selected_files)),
            selected_files,
        )

    def records(self, selected_files: SizedDataFrame | None = None) -> DataFrame:
        """Return data records, repartitioned before parsing to avoid skew from large uploads."""
        numbered_records = posexplode_outer("records").alias("record_no", "record")
        return (
            self._open(selected_files)
            .withColumn("records", csv_text.split_records(col("csv_text")))
            .withColumn("header", csv_text.split_cells(get("records", 0)))
            .select(*_FILE_COLUMNS, "header", numbered_records)
            .where(col("record_no") > 0)
            .repartition("file_id", "record_no")
            .withColumn("cells", csv_text.split_cells(col("record")))
            .withColumn("record_no", col("record_no").cast("bigint"))
            .select(*_RECORD_COLUMNS)
        )

    def digests(self, selected_files: SizedDataFrame) -> DataFrame:
        return self._open(selected_files).select(
            *_FILE_COLUMNS, sha2("csv_text", 256).alias("digest")
        )


class UploadFolder:
    """All files under a folder, listed once at construction. CSV files can be of any size.

    Spark's readers skip empty files and files whose names start with an underscore. To include
    them, ``list_files`` lists the folder into a table, and underscore-prefixed files are read from
    a copy in scratch space. ``file_id`` can be an expression on ``source_file``; by default a file
    gets a new id each time it is uploaded.
    """

    def __init__(
        self, spark: SparkSession, path: str, file_id: Column | None = None
    ) -> None:
        self._spark, self._path = spark, path
        self._copies = Location(spark, scratch_path(spark, "hidden-files"))
        if file_id is None:
            file_id = xxhash64("source_file", "arrived_at", "size")
        listing_df = list_files(spark, path, self._copies)
        timestamped_df = listing_df.withColumn("arrived_at", timestamp_millis("millis"))
        self._listing = measure_size(timestamped_df.withColumn("file_id", file_id))
        self.files = self._listing.rows.select(*_FILE_COLUMNS)

    def _paths(self) -> list[str]:
        return [self._path, *([str(self._copies)] if self._copies.exists() else [])]

    def _all_records(
        self, selected_files: SizedDataFrame | None, as_written: bool = False
    ) -> DataFrame:
        files, arrival_filter = self._listing, None
        if selected_files is not None:
            files = files.bounding(_filter_by_file_ids(files.rows, selected_files))
            arrival_filter = _arrival_pushdown_filter(
                "_metadata.file_modification_time", selected_files
            )
        grammar = Grammar(line_feeds_only=True)
        records_df = read_records(
            self._spark, self._paths(), grammar, as_written, arrival_filter
        )
        return lookup(
            records_df.withColumn("read_from", source_path()), files, ["read_from"]
        )

    def records(self, selected_files: SizedDataFrame | None = None) -> DataFrame:
        return drop_header_records(self._all_records(selected_files)).select(
            *_RECORD_COLUMNS
        )

    def digests(self, selected_files: SizedDataFrame) -> DataFrame:
        """Compute each file's digest from its size and a 128-bit hash of its numbered records.

        Per-record hashes are combined with XOR, so no task has to hold a whole file in memory.
        """
        hash_aggs = (
            bit_xor(xxhash64(lit(salt), "record_no", "written")) for salt in (0, 1)
        )
        records_df = self._all_records(selected_files, as_written=True)
        hashes_df = records_df.groupBy("file_id").agg(
            concat_ws(" ", *hash_aggs).alias("folded")
        )
        files_df = _filter_by_file_ids(self._listing.rows, selected_files).join(
            hashes_df, "file_id", "left"
        )
        return files_df.select(
            *_FILE_COLUMNS, concat_ws(" ", "size", "folded").alias("digest")
        )

    def texts(self, text_column: str) -> DataFrame:
        """Return ``files`` with each file's full text (under 2 GB), for non-splittable formats."""
        binary_df = self._spark.read.load(
            self._paths(), "binaryFile", recursiveFileLookup=True
        )
        contents_df = binary_df.select(
            col("path").alias("read_from"), col("content").cast("string")
        )
        non_empty_files = self._listing.bounding(self._listing.rows.where("size > 0"))
        empty_files_df = self._listing.rows.where("size = 0").select(
            *_FILE_COLUMNS, lit("")
        )
        texts_df = lookup(contents_df, non_empty_files, ["read_from"]).select(
            *_FILE_COLUMNS, col("content").alias(text_column)
        )
        return texts_df.union(empty_files_df)


def csv_header() -> Column:
    """Return the header names of an upload's ``csv_text``, or an empty array if it has none."""
    header_names = csv_text.split_cells(csv_text.first_record(col("csv_text")))
    return coalesce(header_names, array().cast("array<string>"))


def scan_csv_uploads(
    uploads: Uploads, headers: Mapping[str, str], empty_as_null: bool = True
) -> DataFrame:
    """Return each record's ``file_id`` and ``cells_by_header``, using its own file's header."""
    return uploads.records().select("file_id", *cells_by_header(headers, empty_as_null))


def parse_json_records(uploads_df: DataFrame) -> DataFrame:
    """Explode each upload's ``json_text`` into one row per object, stored in the ``members`` map.

    A file that is not a complete array of objects produces one row with null ``members`` and its
    raw text in ``unreadable_text``.
    """
    passthrough_columns = [name for name in uploads_df.columns if name != "json_text"]
    parsed_df = uploads_df.withColumn(
        "objects", json_text.parse_objects(col("json_text"))
    )
    is_unreadable = col("objects").isNull()
    records_df = parsed_df.select(
        *passthrough_columns,
        "objects",
        is_unreadable.alias("is_unreadable"),
        when(is_unreadable, col("json_text")).alias("unreadable_text"),
    ).select(
        *passthrough_columns,
        "is_unreadable",
        "unreadable_text",
        posexplode_outer("objects").alias("object_no", "members"),
    )
    return (
        records_df.where(col("is_unreadable") | col("members").isNotNull())
        .repartition("file_id", "object_no")
        .drop("is_unreadable", "object_no")
    )
