"""Cell-level checks used by every validation rule: required, type and range.

The two profiles differ in how they parse a cell:

========  ============================  ======================================
          strict                        lenient
========  ============================  ======================================
blank     any whitespace                spaces only
text      stripped; null becomes empty  spaces trimmed; an empty cell is null
integer   whole numbers only            fractions are truncated
number    64-bit; NaN passes any bound  32-bit; NaN exceeds every maximum
========  ============================  ======================================
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat, isnan, lit, raise_error, trim, when

from loadgate.functions import numbers, text
from loadgate.spec import STRICT, Field, Rule

_TYPE_NOUNS = {"integer": "an integer", "long": "an integer"}


def is_missing(cell: Column, profile: str = STRICT) -> Column:
    """True if a text cell is blank under the profile."""
    return text.is_blank(cell) if profile == STRICT else text.is_only_spaces(cell)


def read_text_cell(cell: Column, field: Field, profile: str = STRICT) -> Column:
    """Parse a text cell as the field's type, returning null if parsing fails."""
    is_strict = profile == STRICT
    match field.type:
        case "text":
            return (
                text.or_empty(text.strip(cell))
                if is_strict
                else trim(text.or_null(cell))
            )
        case "integer":
            return (
                numbers.strict_integer(cell)
                if is_strict
                else numbers.lenient_integer(cell)
            )
        case "long" if is_strict:
            return numbers.strict_integer(cell).try_cast("bigint")
        case "long":
            return numbers.lenient_integer(cell, "bigint")
        case "number":
            return (
                numbers.strict_number(cell)
                if is_strict
                else numbers.lenient_number(cell)
            )
        case _:
            return (text.strip(cell) if is_strict else cell).try_cast(field.stored_as)


def read_typed_cell(cell: Column, field: Field, profile: str = STRICT) -> Column:
    """Cast a cell from a typed source, such as Parquet, to the field's storage type."""
    value = cell.try_cast(field.stored_as)
    if profile == STRICT and field.type in ("integer", "long"):
        return when((value == cell) & (value % 1 == 0), value)
    return value


def is_out_of_range(
    value: Column, rule: Rule, field: Field, profile: str = STRICT
) -> Column:
    """True if a non-null value violates one of the rule's bounds.

    Lenient numbers are compared as 32-bit floats, or ``0.07`` would exceed a maximum of 0.07.
    """
    use_float32 = profile != STRICT and field.type == "number"

    def match_precision(number: Column | float) -> Column:
        return lit(number).cast("float") if use_float32 else lit(number)

    value = match_precision(value)
    out_of_range = lit(False)
    if rule.minimum is not None:
        out_of_range |= value < match_precision(rule.minimum)
    if rule.above is not None:
        out_of_range |= value <= match_precision(rule.above)
    if rule.maximum is not None:
        exceeds_max = value > match_precision(rule.maximum)
        out_of_range |= (
            exceeds_max & ~isnan(value) if profile == STRICT else exceeds_max
        )
    return out_of_range


def parse_error_message(field: Field) -> str:
    return f"{field.name} is not {_TYPE_NOUNS.get(field.type, f'a {field.type}')}"


def rule_message(
    rule: Rule, field: Field, missing: Column, value: Column, profile: str
) -> Column:
    """Return the error message for a cell's first failed check, or null if all checks pass.

    Bounds are checked before the value is cast to its storage type, so that a huge year is
    reported as out of range. An in-range value that overflows the storage type is a parse error.
    """
    if field.type == "text" and not rule.required:
        return lit(None).cast("string")
    missing_error = (
        (rule.if_missing or f"Missing {field.name}") if rule.required else None
    )
    parse_error = rule.if_unreadable or parse_error_message(field)
    range_error = rule.if_out_of_range or f"{field.name} out of range"

    when_missing = when(missing, missing_error)
    if field.type == "text":
        return when_missing
    return (
        when(value.isNull(), when_missing.otherwise(parse_error))
        .when(is_out_of_range(value, rule, field, profile), range_error)
        .when(value.try_cast(field.stored_as).isNull(), parse_error)
    )


def convert_columns(
    df: DataFrame, types: Mapping[str, str], profile: str = STRICT
) -> DataFrame:
    """Convert text columns to spec types. Blanks become null; a malformed cell fails the job."""

    def parse_or_raise(field: Field) -> Column:
        cell = text.column(field.name)
        value = read_text_cell(cell, field, profile).try_cast(field.stored_as)
        parse_error = raise_error(concat(lit(f"{parse_error_message(field)}: "), cell))
        return when(~is_missing(cell, profile), coalesce(value, parse_error))

    return df.withColumns(
        {name: parse_or_raise(Field(name, dtype)) for name, dtype in types.items()}
    )
