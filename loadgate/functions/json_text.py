"""Parse and serialize the JSON objects that store raw records."""

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    struct,
    to_json,
    when,
)

from loadgate.functions.codegen import evaluate_once
from loadgate.functions.csv_text import last_index

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# The random key keeps the sentinel from colliding with input data.
_SENTINEL = f'{{"{uuid4().hex}":""}}'

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_NEXT_NUMERIC_MEMBER = rf'\G((?:[^":]++|{_STRING}|:(?!\s*+[-0-9]))*+:\s*+)({_NUMBER})'


def _parse_single_value(text: Column, schema: str, sentinel: str) -> Column:
    """Parse a string containing exactly one JSON value; return null for anything else.

    ``from_json`` stops after the first value and ignores trailing content. To detect it, wrap the
    input in an array and check that the second element is the sentinel.
    """
    wrapped = concat(lit("["), text, lit(f",{sentinel}]"))
    parsed = from_json(wrapped, f"array<{schema}>", _STRICT_JSON_OPTIONS)
    return evaluate_once(
        parsed, lambda pair: when(to_json(get(pair, 1)) == sentinel, get(pair, 0))
    )


def parse_object(text: Column) -> Column:
    """Parse a JSON object into a string map, keeping nested values as JSON; null if invalid."""
    return _parse_single_value(text, "map<string,string>", _SENTINEL)


def parse_objects(text: Column) -> Column:
    """Parse a JSON array of objects into an array of string maps; null if invalid.

    Numbers are quoted before parsing to preserve their formatting, so ``1.50`` does not become
    ``1.5``.
    """
    quoted = regexp_replace(text, _NEXT_NUMERIC_MEMBER, '$1"$2"')
    parsed = _parse_single_value(quoted, "array<map<string,string>>", f"[{_SENTINEL}]")
    return evaluate_once(parsed, lambda items: when(forall(items, isnotnull), items))


def get_member(parsed: Column, key: Column | str) -> Column:
    """Return a parsed object's value for ``key``, using the last occurrence of a duplicate key."""
    return get(map_values(parsed), last_index(map_keys(parsed), key))


def get_member_json(text: Column, key: str) -> Column:
    """Extract the value for ``key`` from a JSON object as JSON text; strings keep their quotes."""
    return to_json(from_json(text, f"`{key}` variant", _STRICT_JSON_OPTIONS)[key])


def to_json_object(cells: Mapping[str, Column], keep_nulls: bool = True) -> Column:
    """Serialize named cells as a JSON object, preserving their order."""
    record = struct(*(cell.alias(name) for name, cell in cells.items()))
    return to_json(
        record, {"ignoreNullFields": str(not keep_nulls).lower(), **_TIMESTAMP_OPTIONS}
    )
