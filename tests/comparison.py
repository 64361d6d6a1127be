"""Compare query results with reference SQL results, ignoring row order."""

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa

# JSON string columns, compared without regard to key order, whitespace or escaping.
JSON_COLUMNS = {"raw_record", "strict_payload", "lenient_payload"}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.read_parquet(str(file_pattern)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def _normalize_json(text: str | None) -> str | None:
    try:
        return json.dumps(json.loads(text), sort_keys=True)
    except (TypeError, ValueError):
        return text


def _get_type_name(column: pa.ChunkedArray) -> str:
    return "timestamp" if pa.types.is_timestamp(column.type) else str(column.type)


def _get_normalized_values(name: str, column: pa.ChunkedArray) -> list:
    values = (
        column.cast(pa.int64()) if _get_type_name(column) == "timestamp" else column
    ).to_pylist()
    return list(map(_normalize_json, values)) if name in JSON_COLUMNS else values


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point rounding cannot change the order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, list(map(repr, row))


def _get_sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(
        zip(*map(_get_normalized_values, table.column_names, table.columns)),
        key=_sort_key,
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names, expected.column_names
    column_types = [
        list(map(_get_type_name, table.columns)) for table in (actual, expected)
    ]
    assert column_types[0] == column_types[1], column_types
    for actual_row, expected_row in zip(
        _get_sorted_rows(actual), _get_sorted_rows(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
