"""Validate raw rows against a dataset spec and split them into typed clean rows and rejects."""

from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    struct,
    when,
)

from loadgate.functions import json_text, text
from loadgate.functions.codegen import isolate_codegen
from loadgate.functions.reasons import join_messages
from loadgate.operators import checks
from loadgate.spec import STRICT, DatasetSpec, Field, Rule

CLEAN = "clean"
REJECT = "reject"


@dataclass(frozen=True)
class _ValidationExpressions:
    """A spec's three stages of temporary columns, and the typed columns derived from them."""

    values: dict[str, Column]
    messages: dict[str, Column]
    reason: Column
    typed: dict[str, Column]


def _temp_column_name(spec: DatasetSpec, role: str, name: str) -> str:
    return f"_{spec.profile}_{role}_{spec.names.index(name)}"


@lru_cache(maxsize=128)
def _expressions(
    spec: DatasetSpec, source_types: tuple[str | None, ...]
) -> _ValidationExpressions:
    """Build a spec's validation expressions. Cached because this takes hundreds of JVM calls."""
    rules = {field.name: Rule(field.name, required=False) for field in spec.columns}
    rules.update({rule.column: rule for rule in spec.rules})

    value_cols, message_cols, typed_cols = {}, {}, {}
    for field, source_type in zip(spec.columns, source_types, strict=True):
        cell = text.column(field.header) if source_type else lit(None).cast("string")
        if source_type in ("string", None):
            is_missing = checks.is_missing(cell, spec.profile)
            parse = checks.read_text_cell
        else:
            is_missing = cell.isNull()
            parse = checks.read_typed_cell
        value_name = _temp_column_name(spec, "value", field.name)
        value = col(value_name)
        message = checks.rule_message(
            rules[field.name], field, is_missing, value, spec.profile
        )
        value_cols[value_name] = isolate_codegen(parse(cell, field, spec.profile))
        message_cols[_temp_column_name(spec, "message", field.name)] = isolate_codegen(
            message
        )
        typed_cols[field.name] = value.try_cast(field.stored_as)

    names_in_rule_order = dict.fromkeys(
        [rule.column for rule in spec.rules] + spec.names
    )
    reason = join_messages(
        *(col(_temp_column_name(spec, "message", n)) for n in names_in_rule_order)
    )
    return _ValidationExpressions(value_cols, message_cols, reason, typed_cols)


def keep(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter on computed columns without re-evaluating them.

    Catalyst pushes a ``where`` below the projections it depends on and inlines their expressions
    once per reference, so each cell would be parsed several times. Exploding an array of zero or
    one elements keeps the same rows and avoids predicate pushdown.
    """
    marker = explode(when(condition, array(lit(True))))
    return rows.withColumn("_kept", marker).drop("_kept")


def raw_record(rows: DataFrame, headers: list[str], profile: str = STRICT) -> Column:
    """Serialise the raw values of the ``headers`` columns as one JSON object.

    The strict profile writes an empty cell as ``""``; the lenient profile omits its key.
    """
    dtypes = dict(rows.dtypes)
    normalise_empty = text.or_empty if profile == STRICT else text.or_null
    cells = {
        name: (
            normalise_empty(text.column(name))
            if dtypes[name] == "string"
            else text.column(name)
        )
        for name in headers
    }
    return json_text.to_json_object(cells, keep_nulls=profile == STRICT)


class Validation:
    """Raw rows validated against one spec using only projections: no shuffle or Python UDFs.

    Columns are matched by exact header name, and a missing column is treated as blank in every
    row. A typed column without a rule is optional but must be parseable. ``rows`` keeps every
    input column; the column attributes and methods refer to temporary columns in it. Supports
    both batch and streaming DataFrames.

    ``defect`` holds a record-level error, such as an unreadable file. When non-null, it is the
    row's only error message.
    """

    def __init__(
        self, rows: DataFrame, spec: DatasetSpec, defect: Column | None = None
    ) -> None:
        self._delivered = dict(rows.dtypes)
        self._expressions = _expressions(
            spec, tuple(map(self._delivered.get, spec.headers))
        )
        reason = self._expressions.reason
        reason_name = f"_{spec.profile}_reason"
        self.spec = spec
        self.rows = (
            rows.withColumns(self._expressions.values)
            .withColumns(self._expressions.messages)
            .withColumn(
                reason_name, reason if defect is None else coalesce(defect, reason)
            )
        )
        self.error_reason = col(reason_name)
        self.is_valid = self.error_reason == ""

    @property
    def target(self) -> Column:
        return when(self.is_valid, CLEAN).otherwise(REJECT)

    def value(self, name: str) -> Column:
        """Return a column cast to its storage type, or null where it cannot be parsed."""
        return self._expressions.typed[name]

    def values(self, *names: str) -> list[Column]:
        """Return the given typed columns under their staging names; defaults to all columns."""
        return [self.value(name).alias(name) for name in names or self.spec.names]

    def message(self, name: str) -> Column:
        """Return the error message for a column's rule, or null where the cell is valid."""
        return col(_temp_column_name(self.spec, "message", name))

    def verdicts(self, *passthrough: Column | str) -> DataFrame:
        """Return the ``passthrough`` columns, ``is_valid`` and ``error_reason`` for every row."""
        return self.rows.select(
            *passthrough,
            self.is_valid.alias("is_valid"),
            self.error_reason.alias("error_reason"),
        )

    def clean(self, *passthrough: Column | str) -> DataFrame:
        """Return the ``passthrough`` columns and the typed, renamed columns for valid rows."""
        return keep(self.rows, self.is_valid).select(*passthrough, *self.values())

    def rejected(self, *passthrough: Column | str) -> DataFrame:
        """Return the ``passthrough`` columns and ``error_reason`` for invalid rows."""
        reason = self.error_reason.alias("error_reason")
        return keep(self.rows, ~self.is_valid).select(*passthrough, reason)

    def failures(self, *passthrough: Column | str) -> DataFrame:
        """Return one row per invalid cell: ``field_name``, the raw ``cell`` and its ``message``."""

        def build_failure_struct(field: Field) -> Column:
            cell = (
                text.column(field.header)
                if field.header in self._delivered
                else lit(None)
            )
            details = struct(
                lit(field.name).alias("field_name"),
                cell.cast("string").alias("cell"),
                self.message(field.name).alias("message"),
            )
            return when(self.message(field.name).isNotNull(), details)

        failures = when(
            ~self.is_valid, array(*map(build_failure_struct, self.spec.columns))
        )
        return self.rows.select(*passthrough, inline(failures)).where(
            col("message").isNotNull()
        )
