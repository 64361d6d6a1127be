"""Synthetic text and DataFrame builders for the corpus operator tests."""

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loadgate.llm.tasks import arrow_schema

DOCUMENT_SCHEMA = "doc_id long, text string"


def words(
    seed: int, num_words: int, alphabet: str = string.ascii_lowercase
) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    ]


def prose(seed: int, num_words: int, alphabet: str = string.ascii_lowercase) -> str:
    return " ".join(words(seed, num_words, alphabet))


def table(
    spark: SparkSession, rows: list[tuple], schema_ddl: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame with several partitions, so that no single task processes every row."""
    schema = arrow_schema(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(3)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sort_rows(tuple(row) for row in selected_df.collect())


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
