"""Column expressions for string values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    col,
    contains,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    substring,
    transform,
    trim,
    when,
)

# Unicode whitespace plus the separators U+001C to U+001F; U+3000 is the highest such code point.
WHITE_SPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())


def column(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``dfs``."""
    existing_names = {col_name.lower() for df in dfs for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _starts_with_visible_ascii(cell: Column) -> Column:
    return cell.between("!", "~")


def _may_end_in_white_space(cell: Column) -> Column:
    last_bytes = bytes(sorted({char.encode()[-1] for char in WHITE_SPACE}))
    return contains(lit(last_bytes), substring(cell.cast("binary"), -1, 1))


def strip(cell: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, preserving nulls.

    ``btrim`` with a character set scans the whole string. Most values need no trimming, and
    checking the first and last byte detects that at a fraction of the cost.
    """
    is_trimmed = _starts_with_visible_ascii(cell) & ~_may_end_in_white_space(cell)
    return when(is_trimmed, cell).otherwise(btrim(cell, lit(WHITE_SPACE)))


def is_blank(cell: Column) -> Column:
    """Check whether the cell is null, empty or only whitespace. Never returns null."""
    is_empty_after_trim = btrim(cell, lit(WHITE_SPACE)) == ""
    return cell.isNull() | (~_starts_with_visible_ascii(cell) & is_empty_after_trim)


def is_only_spaces(cell: Column) -> Column:
    """Check whether the cell is null, empty or only spaces (U+0020). Never returns null."""
    return cell.isNull() | (trim(cell) == "")


def or_empty(cell: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(cell, lit(""))


def or_null(cell: Column) -> Column:
    """Replace an empty string with null."""
    return when(cell != "", cell)


def shape(cell: Column) -> Column:
    """Return a format mask: runs of ASCII digits become ``9`` and runs of ASCII letters ``a``."""
    return regexp_replace(regexp_replace(cell, "[0-9]+", "9"), "[A-Za-z]+", "a")


def distinct_names(names: Column) -> Column:
    """Trim an array's strings, drop blanks and deduplicate, keeping first occurrences."""
    return array_distinct(F.filter(transform(names, strip), lambda name: name != ""))


def words(text: Column) -> Column:
    """Tokenize text into lowercase runs of letters and digits."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
