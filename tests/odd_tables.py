"""Copy a data directory and inject synthetic edge-case values for testing."""

import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NON_NULLABLE_COLUMNS = {
    "raw_movies": {"source_file", "feed", "arrived_at"},
    "movie_files": {"source_file", "feed", "arrived_at"},
    "movie_dumps": {"source_file", "piece_no", "piece_text"},
    "customer_files": {"source_file"},
    "stg_movies": set(),
    "stg_rejects": set(),
    "reject_log": set(),
    "pending_rejects": {"batch_id"},
    "reject_fixes": {"reject_id", "header_name", "fixed_at"},
    "load_runs": {"source_file", "rule_profile", "started_at"},
    "feeds": {"rule_profile"},
    "field_rules": {"spec_name", "field_name", "value_type", "is_required"},
    "customer": set(),
    "events": set(),
    "lineitem": set(),
}
TABLES_WITHOUT_KEYS = {"stg_movies", "reject_log"}

EDGE_CASE_STRINGS = [
    *(
        "",
        " ",
        "\t",
        "\xa0",
        "all",
        "null",
        "NaN",
        "-0",
        "1e400",
        "9" * 39,
        "2147483647",
        "; ",
    ),
    *(
        "é/ %+=",
        "É",
        "🎬",
        "Title",
        "{}",
        "[]",
        "a; a; b",
        "x\r\ny",
        "#\\",
        "Unknown error",
    ),
]
EDGE_CASE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),
    datetime(2025, 3, 1, tzinfo=UTC),
    datetime(2025, 4, 15, tzinfo=UTC),
    datetime(2100, 1, 1, tzinfo=UTC),
]


def _get_edge_case_values(data_type: pa.DataType) -> list:
    if pa.types.is_string(data_type):
        return EDGE_CASE_STRINGS
    if pa.types.is_integer(data_type):
        return [0, -1, 7, 2**31 - 1, -(2**31)]
    if pa.types.is_floating(data_type):
        return [0.0, -1.5, 1e30, float("nan"), float("inf"), float("-inf")]
    return EDGE_CASE_TIMESTAMPS if pa.types.is_timestamp(data_type) else [True, False]


def _inject_edge_cases(
    table_name: str, table: pa.Table, fraction: float, seed: int
) -> pa.Table:
    """Replace a fraction of non-key values with edge cases, keeping duplicate rows identical."""
    fields = list(table.schema)[0 if table_name in TABLES_WITHOUT_KEYS else 1 :]
    rows = table.to_pylist()
    for row in rows:
        rng = random.Random(f"{seed}{row}")
        for field in fields:
            if rng.random() < fraction:
                use_null = (
                    field.name not in NON_NULLABLE_COLUMNS[table_name]
                    and rng.random() < 0.3
                )
                row[field.name] = (
                    None if use_null else rng.choice(_get_edge_case_values(field.type))
                )
    return pa.Table.from_pylist(rows, table.schema)


def write_edge_case_tables(
    data_dir: str, output_dir: Path, fraction: float = 0.04, seed: int = 0
) -> str:
    for table_name in NON_NULLABLE_COLUMNS:
        table = pq.read_table(Path(data_dir) / f"{table_name}.parquet")
        pq.write_table(
            _inject_edge_cases(table_name, table, fraction, seed),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)
