"""List files recursively into a table, and copy hidden files that Spark's readers would skip."""

import os
import shutil
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from hashlib import sha256
from itertools import batched
from stat import S_ISDIR
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if
from pyspark.sql.pandas.types import from_arrow_schema

from loadgate.sources.location import Location, is_data_name
from loadgate.sources.scratch import scratch_path, snapshot
from loadgate.sources.workers import ship_library

_LOCAL_SCHEME = "file:"
# A null size marks a pending entry: discovered but not yet visited.
_ENTRY_SCHEMA = pa.schema(
    {
        "source_file": pa.string(),
        "is_hidden": pa.bool_(),
        "millis": pa.int64(),
        "size": pa.int64(),
        "read_from": pa.string(),
    }
)
_ENTRIES_PER_BATCH = 50_000


def list_files(spark: SparkSession, path: str, copies: Location) -> DataFrame:
    """Materialise ``Location.files`` as ``source_file``, ``millis``, ``size`` and ``read_from``.

    Hidden files are copied to ``copies`` and must be read from there. On a mounted file system,
    executors list and copy. Otherwise the driver does, as Python workers have no Hadoop client.
    """
    root = Location(spark, path)
    if str(root).startswith(_LOCAL_SCHEME) and str(copies).startswith(_LOCAL_SCHEME):
        entries_df = _walk_on_executors(spark, root, str(copies))
    else:
        entries_df = _stored(spark, _walk_on_driver(spark, root, str(copies)))
    return entries_df.drop("is_hidden")


def _get_copy_path(path: str, copies: str) -> str:
    """Return the path for a file's copy, keeping the extension so Spark can detect compression."""
    return f"{copies}/{sha256(path.encode()).hexdigest()}{os.path.splitext(path)[1]}"


def _to_record_batches(entries: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    for batch in batched(entries, _ENTRIES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(
            [dict(zip(_ENTRY_SCHEMA.names, row)) for row in batch], _ENTRY_SCHEMA
        )


def _stored(spark: SparkSession, entries: Iterable[tuple]) -> DataFrame:
    table_dir = Location(spark, scratch_path(spark, "listing"))
    table_dir.make_folder()
    for batch in _to_record_batches(entries):
        spark.createDataFrame(pa.table(batch)).coalesce(1).write.parquet(
            str(table_dir), "append"
        )
    return spark.read.schema(from_arrow_schema(_ENTRY_SCHEMA)).parquet(str(table_dir))


def _walk_on_driver(
    spark: SparkSession, root: Location, copies: str
) -> Iterator[tuple]:
    for file in root.files():
        read_from = file.path
        if file.is_hidden:
            read_from = _get_copy_path(file.path, copies)
            Location(spark, file.path).copy_to(Location(spark, read_from))
        yield file.path, file.is_hidden, file.modified_millis, file.size, read_from


def _walk_on_executors(spark: SparkSession, root: Location, copies: str) -> DataFrame:
    """Walk the folder tree breadth-first, distributing each level's entries across tasks."""
    ship_library(spark)
    pending_df = _stored(spark, ((match, False) for match in root.matches()))
    level_dfs = []
    is_pending = col("size").isNull()
    while True:
        visit = partial(_visit_batches, copies=copies, must_exist=not level_dfs)
        observation = Observation()
        entries_df = pending_df.select("source_file", "is_hidden").mapInArrow(
            visit, pending_df.schema
        )
        level_df = snapshot(
            entries_df.observe(observation, count_if(is_pending).alias("waiting"))
        ).rows
        level_dfs.append(level_df.where(~is_pending))
        if not (count := observation.get["waiting"]):
            return reduce(DataFrame.union, level_dfs)
        num_tasks = max(
            min(count, spark.sparkContext.defaultParallelism),
            count // _ENTRIES_PER_BATCH,
        )
        pending_df = level_df.where(is_pending).repartition(num_tasks)


def _visit_batches(
    batches: Iterator[pa.RecordBatch], copies: str, must_exist: bool
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    return _to_record_batches(
        entry for row in rows for entry in _visit(*row, copies, must_exist)
    )


def _visit(
    path: str, is_hidden: bool, copies: str, must_exist: bool
) -> Iterator[tuple]:
    """Yield a file's entry, or pending entries for a folder's children.

    A missing path yields nothing, or raises if ``must_exist`` is set.
    """
    local_path = path.removeprefix(_LOCAL_SCHEME)
    try:
        status = os.stat(local_path)
    except FileNotFoundError:
        if must_exist:
            raise
        return
    if S_ISDIR(status.st_mode):
        with os.scandir(local_path) as children:
            for name in filter(is_data_name, (child.name for child in children)):
                yield f"{path.rstrip('/')}/{name}", is_hidden or name.startswith("_")
        return
    read_from = path
    is_hidden |= os.path.basename(local_path).startswith("_")
    if is_hidden:
        read_from = _get_copy_path(path, copies)
        _copy_atomically(local_path, read_from.removeprefix(_LOCAL_SCHEME))
    yield path, is_hidden, status.st_mtime_ns // 1_000_000, status.st_size, read_from


def _copy_atomically(source: str, target: str) -> None:
    """Copy to a hidden temporary file and rename it, so task retries never expose partial files."""
    folder = os.path.dirname(target)
    os.makedirs(folder, exist_ok=True)
    os.replace(shutil.copyfile(source, f"{folder}/.{uuid4().hex}"), target)
