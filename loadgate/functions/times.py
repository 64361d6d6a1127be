"""Date and time arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    substring_index,
    unix_micros,
)

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 86_400 * _MICROS_PER_SECOND


def _floor_div(micros: Column, unit: int) -> Column:
    return call_function("div", micros - pmod(micros, lit(unit)), lit(unit))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        _floor_div(unix_micros(timestamp), _MICROS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the UTC month of a timestamp as ``YYYY-MM``."""
    return substring_index(utc_date(timestamp).cast("string"), "-", 2)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return whole seconds from ``start`` to ``end``, rounded toward negative infinity."""
    return _floor_div(unix_micros(end) - unix_micros(start), _MICROS_PER_SECOND)
