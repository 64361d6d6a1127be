"""Build and parse rejection reasons, which store a row's error messages as a delimited string."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    concat_ws,
    lit,
    size,
    split,
    when,
)

SEPARATOR = "; "
UNKNOWN_ERROR = "Unknown error"


def join_messages(*messages: Column) -> Column:
    """Join the non-null messages in order, returning an empty string if there are none."""
    return concat_ws(SEPARATOR, *messages)


def split_messages(reason: Column | str, default: str | None = None) -> Column:
    """Split a reason into its distinct non-empty messages.

    If there are none and ``default`` is given, return an array containing only ``default``.
    """
    parts = split(coalesce(reason, lit("")), SEPARATOR)
    messages = array_distinct(array_remove(parts, ""))
    if default is None:
        return messages
    return when(size(messages) > 0, messages).otherwise(array(lit(default)))
