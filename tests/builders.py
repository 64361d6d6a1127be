"""Builders for small test inputs. All movies, people and feeds are fictional."""

import csv
import io
import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadgate.datasets.movies import DELIVERY_SCHEMA, HEADERS, STRICT_MOVIES

START_TIME = datetime(2025, 4, 1, tzinfo=UTC)

VALID_RAW_ROW = {
    "rank_num": "1",
    "title": "Harbour Lights",
    "genre": "Drama",
    "description": "A keeper waits.",
    "director": "Ada Quill",
    "actors": "Bo Marsh, Cy Fenn",
    "release_year": "2014",
    "runtime_minutes": "121",
    "rating": "8.1",
    "votes": "1000",
    "revenue_millions": "33.5",
    "metascore": "76",
}
VALID_TYPED_ROW = VALID_RAW_ROW | {
    field.name: (int if field.stored_as == "int" else float)(VALID_RAW_ROW[field.name])
    for field in STRICT_MOVIES.columns
    if field.type != "text"
}


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from ``START_TIME``."""
    return START_TIME + timedelta(**offset)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame through Arrow, so that reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first and timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_sorted_tuples(df, column)]


def deliveries(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build one record per override dict from valid defaults, numbered from 1 and an hour apart."""
    source_metadata = {
        "source_file": "a.csv",
        "feed": "north",
        "arrived_at": at(days=1),
    }
    rows = (
        {"record_id": record_id, "captured_at": at(hours=record_id)}
        | source_metadata
        | VALID_RAW_ROW
        | override
        for record_id, override in enumerate(overrides, 1)
    )
    return create_df(spark, DELIVERY_SCHEMA, rows)


def create_staged_df(spark: SparkSession, *overrides: dict) -> DataFrame:
    schema = ", ".join(
        f"{field.name} {field.stored_as}" for field in STRICT_MOVIES.columns
    )
    return create_df(
        spark, schema, (VALID_TYPED_ROW | override for override in overrides)
    )


def payload(**overrides: str | None) -> str:
    return json.dumps(
        {HEADERS.get(name, name): v for name, v in (VALID_RAW_ROW | overrides).items()}
    )


def stored_rejects(spark: SparkSession, *overrides: dict) -> DataFrame:
    schema = (
        "reject_id bigint, source_file string, raw_record string, error_reason string, "
        "created_at timestamp"
    )
    defaults = {
        "source_file": "a.csv",
        "raw_record": "{}",
        "error_reason": "x",
        "created_at": START_TIME,
    }
    return create_df(
        spark,
        schema,
        (
            {"reject_id": i} | defaults | override
            for i, override in enumerate(overrides, 1)
        ),
    )


def fixes(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build fixes from ``(reject_id, header_name, new_value, fixed_at)`` tuples."""
    schema = "fix_id bigint, reject_id bigint, header_name string, new_value string, fixed_at timestamp"
    return create_df(
        spark, schema, ((fix_id, *row) for fix_id, row in enumerate(rows, 1))
    )


def uploads(spark: SparkSession, *files: tuple[str, str | None]) -> DataFrame:
    """Build uploads from ``(source_file, csv_text)`` tuples, numbered from 1 and a day apart."""
    schema = "file_id bigint, source_file string, arrived_at timestamp, csv_text string"
    rows = (
        (file_id, name, at(days=file_id), text)
        for file_id, (name, text) in enumerate(files, 1)
    )
    return create_df(spark, schema, rows)


def build_movie_csv(*overrides: dict, columns: Iterable[str] = HEADERS) -> str:
    """Build CSV text with one movie row per override dict, starting from valid defaults."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator="\n")
    writer.writerow(HEADERS.get(name, name) for name in columns)
    writer.writerows(
        [(VALID_RAW_ROW | override).get(name) for name in columns]
        for override in overrides
    )
    return buffer.getvalue()


def write(path: Path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)
