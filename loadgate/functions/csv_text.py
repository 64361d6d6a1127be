"""Column expressions for parsing CSV text and working with records as arrays of cells."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    concat,
    create_map,
    get,
    length,
    lit,
    map_concat,
    map_filter,
    map_from_arrays,
    nullif,
    regexp_extract_all,
    regexp_substr,
    replace,
    reverse,
    size,
    substr,
    substring,
    to_json,
    transform,
    when,
)

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
EXTRA_CELLS_KEY = "null"

# An escaped quote ("") matches as two adjacent quoted segments. Possessive quantifiers keep
# matching linear and avoid stack overflows for cells of any length.
_CELL = r'(?:"[^"]*")*+[^,\n]*'
_RECORD = rf"(?=[^\n]){_CELL}(?:,{_CELL})*+"


def _normalise_text(text: Column) -> Column:
    without_bom = when(
        text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))
    ).otherwise(text)
    return replace(without_bom, lit("\r\n"), lit("\n"))


def split_records(text: Column) -> Column:
    """Split CSV text into records, including the header and skipping the BOM and empty lines."""
    return regexp_extract_all(_normalise_text(text), lit(_RECORD), 0)


def first_record(text: Column) -> Column:
    """Return the header record of CSV text, or null if there is none."""
    return regexp_substr(_normalise_text(text), lit(_RECORD))


def _unquote(cell: Column) -> Column:
    unquoted = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
    return when(cell.startswith('"') & cell.endswith('"'), unquoted).otherwise(cell)


def split_cells(record: Column) -> Column:
    """Split a record into unquoted, untrimmed cells, keeping empty cells, even trailing ones."""
    raw_cells = regexp_extract_all(concat(record, lit(",")), lit(rf"\G({_CELL}),"), 1)
    return transform(raw_cells, _unquote)


def last_index(names: Column, name: Column | str) -> Column:
    """Return the zero-based index of the last occurrence of ``name``, or null if not found."""
    from_end = array_position(reverse(names), name)
    return when(from_end > 0, size(names) - from_end.cast("int"))


def get_cell_by_name(header: Column, cells: Column, name: Column | str) -> Column:
    """Return the cell in the last column called ``name``, or null if either is missing."""
    from_end = nullif(array_position(reverse(header), name), lit(0))
    return get(cells, size(header) - from_end.cast("int"))


def extra_cells(header: Column, cells: Column) -> Column:
    """Return the cells beyond the last header column."""
    return F.slice(cells, size(header) + 1, size(cells))


def _cells_by_name(header: Column, cells: Column) -> Column:
    names = array_distinct(header)
    is_well_formed = (size(cells) == size(header)) & (size(names) == size(header))
    values = transform(names, lambda name: get_cell_by_name(header, cells, name))
    record = when(is_well_formed, map_from_arrays(header, cells))
    return record.otherwise(map_from_arrays(names, values))


def record_json(header: Column, cells: Column) -> Column:
    """Serialize a record as a JSON object keyed by header name.

    Duplicate header names use the last occurrence, and missing cells are null. Extra cells are
    stored as an array under ``EXTRA_CELLS_KEY``, replacing any column of that name.
    """
    record = _cells_by_name(header, cells)
    named_cells = map_filter(record, lambda name, _: name != EXTRA_CELLS_KEY)
    extras = create_map(
        lit(EXTRA_CELLS_KEY), extra_cells(header, cells).cast("variant")
    )
    json_with_extras = to_json(
        map_concat(named_cells.cast("map<string,variant>"), extras)
    )
    return when(size(cells) > size(header), json_with_extras).otherwise(to_json(record))


def filled_cells_json(header: Column, cells: Column) -> Column:
    """Serialize a record like ``record_json``, omitting empty, missing and extra cells."""
    return to_json(
        map_filter(_cells_by_name(header, cells), lambda _, cell: cell != "")
    )
