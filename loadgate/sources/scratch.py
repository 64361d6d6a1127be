"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, to_json

from loadgate.functions.text import column
from loadgate.sources.location import Location

_BYTES_PER_FIELD = 16

_app_scratch_folders: dict[tuple[str, str], str] = {}
_scope = ContextVar("scratch_scope", default="")


def _shared_root(spark: SparkSession) -> str:
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if root := configured_dir or spark.sparkContext.getCheckpointDir():
        return root
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()


def app_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path below ``spark.checkpoint.dir`` that lasts as long as the application."""
    root = _shared_root(spark)
    cache_key = spark.sparkContext.applicationId, root
    if cache_key not in _app_scratch_folders:
        folder = Location(spark, root) / f"loadgate-{uuid4().hex}"
        folder.make_temporary_folder()
        _app_scratch_folders[cache_key] = str(folder)
    return f"{_app_scratch_folders[cache_key]}/{prefix}-{uuid4().hex}"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the active ``scratch_scope``, or else an ``app_scratch_path``."""
    scope = _scope.get()
    return (
        f"{scope}/{prefix}-{uuid4().hex}" if scope else app_scratch_path(spark, prefix)
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this scope's scratch data on exit, so it does not accumulate in long-running jobs."""
    with Location(spark, app_scratch_path(spark, "scope")).transient() as folder:
        token = _scope.set(str(folder))
        try:
            yield
        finally:
            _scope.reset(token)


@dataclass(frozen=True)
class SizedDataFrame:
    """A DataFrame with its row count and estimated uncompressed size in bytes."""

    rows: DataFrame
    count: int
    size: int

    def bounding(self, derived_df: DataFrame) -> Self:
        """Reuse these statistics as upper bounds for a filtered or aggregated DataFrame."""
        return replace(self, rows=derived_df)


def _size_aggregates(df: DataFrame) -> list[Column]:
    row_size = lit(_BYTES_PER_FIELD * len(df.columns)).cast("bigint")
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary") or "<" in dtype:
            serialised = to_json(column(name)) if "<" in dtype else column(name)
            row_size += coalesce(octet_length(serialised), lit(0))
    return [
        F.count("*").alias("count"),
        coalesce(F.sum(row_size), lit(0)).alias("size"),
    ]


def measure_size(df: DataFrame) -> SizedDataFrame:
    """Compute row count and size for a DataFrame that is cheap to reread, like a config table."""
    return SizedDataFrame(df, *df.agg(*_size_aggregates(df)).first())


def snapshot(df: DataFrame) -> SizedDataFrame:
    """Materialise a DataFrame in scratch storage, collecting row count and size during the write.

    Downstream steps read the stored table, so they see the same rows on every evaluation, their
    query plans stay short, and no data is lost if an executor fails.
    """
    spark = df.sparkSession
    observation = Observation()
    path = scratch_path(spark, "snapshot")
    df.observe(observation, *_size_aggregates(df)).write.parquet(path)
    return SizedDataFrame(spark.read.schema(df.schema).parquet(path), **observation.get)
