"""Run Arrow and NumPy code inside Spark tasks, on slices of bounded size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from loadgate.sources.workers import ship_library

SLICE_BYTES = 1 << 19
SLICE_ROWS = 1 << 10


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def iter_slices(
    values: pa.Array, max_size: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Yield slices of at most ``max_rows`` rows and ``max_size`` text bytes or list elements.

    An oversized value is never split; it gets its own slice.
    """
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    ends = np.cumsum(length_func(values).fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(values):
        limit = max_size + (ends[start - 1] if start else 0)
        stop = int(
            np.clip(np.searchsorted(ends, limit, "right"), start + 1, start + max_rows)
        )
        yield slice(start, stop)
        start = stop


def sliced_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array | np.ndarray | list],
    return_type: str,
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on slices sized by the first input column.

    ``func`` must return one value per row, as an array or a list. The UDF is marked
    non-deterministic only to stop Spark from inlining it into a filter and evaluating it twice.
    """
    ship_library(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_slices(columns[0]):
                yield pa.array(
                    func(*(values[row_slice] for values in columns)), arrow_type
                )

    return arrow_udf(apply, spark_type).asNondeterministic()


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterator[dict]], schema_ddl: str
) -> DataFrame:
    """Apply ``func`` to each record batch; it yields zero or more batches as dicts of columns.

    Missing columns are filled with nulls.
    """
    ship_library(df.sparkSession)
    schema = arrow_schema(schema_ddl)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in func(batch):
                num_rows = len(next(iter(columns.values())))
                nulls = {field.name: pa.nulls(num_rows, field.type) for field in schema}
                yield pa.record_batch(nulls | columns, schema=schema)

    return df.mapInArrow(apply, schema_ddl)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], pa.Table], schema_ddl: str
) -> DataFrame:
    """Group by ``key`` and apply ``func``; the caller must ensure each group fits in memory."""
    ship_library(df.sparkSession)
    schema = arrow_schema(schema_ddl)

    def apply(group: pa.Table) -> pa.Table:
        return func(group).cast(schema)

    return df.groupBy(key).applyInArrow(apply, schema_ddl)


def arrow_schema(schema_ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema such as ``id long, text string`` to an Arrow schema."""
    return pa.schema(to_arrow_type(DataType.fromDDL(schema_ddl)))
