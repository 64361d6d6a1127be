"""Strict and lenient numeric parsers for string columns.

Every parser returns null for invalid input and never raises, so it is safe anywhere in a query
plan. Plain digits, by far the most common input, take a fast path with a direct cast; only other
values are matched against the full grammar. Values are checked before casting because a failed
cast incurs the cost of a Java exception.
"""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    call_function,
    lit,
    regexp_replace,
    replace,
    when,
)

from loadgate.functions.text import WHITE_SPACE

WIDEST_INTEGER = "decimal(38,0)"

_PLAIN_INTEGER = r"\A[0-9]{1,18}\z"
_PLAIN_NUMBER = r"\A[0-9]++\.?[0-9]*+\z"

_STRICT_PADDING = r"[\s\x1c-\x1f\x85\p{Z}]*+"
_STRICT_DIGITS = "[0-9](?:_?[0-9])*+"
_STRICT_INTEGER = "[+-]?[0-9](?:_?[0-9]){0,37}+"
_STRICT_NUMBER = (
    rf"[+-]?(?:(?:{_STRICT_DIGITS}(?:\.(?:{_STRICT_DIGITS})?)?|\.{_STRICT_DIGITS})"
    rf"(?:e[+-]?{_STRICT_DIGITS})?|inf|infinity)"
)

_LENIENT_PADDING = r"[\x00-\x20\x7f]*+"
_LENIENT_INTEGER = r"([+-]?)(?=[0-9.])([0-9]*+)(?:\.[0-9]*+)?"
_LENIENT_NUMBER = (
    r"[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:e[+-]?[0-9]++)?[fd]?"
    r"|0x[0-9a-f.]++p[+-]?[0-9]++[fd]?|inf|infinity|nan)"
)


def _full_match_pattern(grammar: str, padding: str) -> str:
    return rf"(?i)\A{padding}{grammar}{padding}\z"


def _strip_padding_and_underscores(cell: Column) -> Column:
    return replace(btrim(cell, lit(WHITE_SPACE)), lit("_"))


def strict_integer(cell: Column) -> Column:
    """Parse an optional sign and up to 38 ASCII digits, allowing single underscores between digits.

    Accepts ``+7``, ``007`` and ``1_000``; rejects ``76.0``, ``1e2`` and ``1,000``.
    """
    return when(
        cell.rlike(_PLAIN_INTEGER), cell.try_cast("bigint").cast(WIDEST_INTEGER)
    ).when(
        cell.rlike(_full_match_pattern(_STRICT_INTEGER, _STRICT_PADDING)),
        _strip_padding_and_underscores(cell).try_cast(WIDEST_INTEGER),
    )


def strict_number(cell: Column) -> Column:
    """Parse a decimal number, ``inf``, ``infinity`` or ``nan`` as the nearest double.

    Accepts ``7.``, ``.5`` and ``1E2``; rejects ``7f``, ``0x10`` and a lone decimal point.
    """
    return (
        when(cell.rlike(_PLAIN_NUMBER), cell.try_cast("double"))
        .when(
            cell.rlike(_full_match_pattern(_STRICT_NUMBER, _STRICT_PADDING)),
            _strip_padding_and_underscores(cell).try_cast("double"),
        )
        .when(
            cell.rlike(_full_match_pattern("[+-]?nan", _STRICT_PADDING)), float("nan")
        )
    )


def lenient_integer(cell: Column, width: str = "int") -> Column:
    """Parse an integer of type ``width``, truncating any fraction: ``7.9`` is 7, ``.`` is 0."""
    pattern = _full_match_pattern(_LENIENT_INTEGER, _LENIENT_PADDING)
    return when(cell.rlike(_PLAIN_INTEGER), cell.try_cast(width)).when(
        cell.rlike(pattern), regexp_replace(cell, pattern, r"$1\0$2").try_cast(width)
    )


def lenient_number(cell: Column) -> Column:
    """Parse a number as the nearest 32-bit float: ``7f`` is 7 and ``1e39`` is infinity."""
    pattern = _full_match_pattern(_LENIENT_NUMBER, _LENIENT_PADDING)
    is_number = cell.rlike(_PLAIN_NUMBER) | cell.rlike(pattern)
    return when(is_number, cell.try_cast("float"))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value.cast("double")) <= sys.float_info.max, value)


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide non-negative integers and round up, avoiding floating-point error."""
    return call_function("div", dividend + divisor - 1, lit(divisor))
