"""Evaluate candidate rule sets stored in a table before adopting one.

A rule has ``rule_id``, ``spec_name``, ``field_name``, ``value_type``, ``is_required`` and the
inclusive ``lower_bound`` and ``upper_bound``. Values are parsed strictly.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_or,
    call_function,
    col,
    concat,
    dense_rank,
    floor,
    inline,
    isnan,
    lit,
    struct,
    when,
)

from loadgate.datasets import movies
from loadgate.functions.numbers import strict_integer, strict_number
from loadgate.functions.text import is_blank
from loadgate.operators.joins import lookup
from loadgate.operators.validation import keep
from loadgate.sources.scratch import measure_size, snapshot

_SETS_PER_MASK = 64


def _first_failed_check() -> Column:
    """Return the first check a cell fails, or null if it passes. NaN passes all bounds checks."""
    value_type = col("value_type")
    value = col("value")
    return (
        when(is_blank(col("cell")), when(col("is_required"), "missing"))
        .when(
            value.isNull(),
            when(value_type.isin("integer", "number"), concat(lit("not_"), value_type)),
        )
        .when(isnan(value), None)
        .when(value < col("lower_bound"), "too_low")
        .when(value > col("upper_bound"), "too_high")
    )


def _apply_rules(
    records: DataFrame, rules: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Unpivot records, join each cell to its rules and put the first failed check in ``fault``.

    Only columns referenced by a rule are read. Rules on unknown columns are evaluated against null.
    """
    column_no = array_position(lit(movies.COLUMNS), col("field_name")).cast("int")
    indexed_rules = measure_size(rules.withColumn("column_no", column_no))
    index_rows = (
        indexed_rules.rows.select("column_no").distinct().take(len(movies.COLUMNS) + 1)
    )

    cells = [lit(None).cast("string"), *map(col, movies.COLUMNS)]
    used_indexes = sorted({index for (index,) in index_rows}) or [0]
    pairs = (
        struct(lit(i).alias("column_no"), cells[i].alias("cell")) for i in used_indexes
    )
    joined = lookup(
        records.select(*passthrough_cols, inline(array(*pairs))),
        indexed_rules,
        ["column_no"],
    )

    value_type = col("value_type")
    cell = col("cell")
    value = when(value_type == "integer", strict_integer(cell).cast("double"))
    value = value.when(value_type == "number", strict_number(cell))
    return joined.withColumn("value", value).withColumn("fault", _first_failed_check())


def find_rule_violations(deliveries: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per distinct record and violated rule, including the raw value."""
    violations = keep(
        _apply_rules(deliveries, rules, "record_id"), col("fault").isNotNull()
    )
    return violations.select(
        "record_id", "rule_id", "spec_name", "field_name", "cell", "fault"
    ).distinct()


def compute_rule_change_impact(deliveries: DataFrame, rules: DataFrame) -> DataFrame:
    """Count distinct records per rule set and feed, by current (strict) and candidate outcome.

    Each rule set is assigned one bit in a bitmask. A record's violations are ORed into the mask
    before the shuffle, so a single row holds its results for up to 64 rule sets.
    """
    set_index = dense_rank().over(Window.orderBy("spec_name")) - 1
    bit = call_function("shiftleft", lit(1).cast("long"), set_index % _SETS_PER_MASK)
    mask_cols = {"mask_no": floor(set_index / _SETS_PER_MASK), "bit": bit}
    rules_with_bits = snapshot(rules.withColumns(mask_cols))

    baseline = movies.validate_deliveries(deliveries)
    records = baseline.rows.withColumn("was_accepted", baseline.is_valid)
    group_cols = ["mask_no", "feed", "was_accepted"]
    outcomes = (
        _apply_rules(records, rules_with_bits.rows, "record_id", "feed", "was_accepted")
        .groupBy(*group_cols, "record_id")
        .agg(
            bit_or(when(col("fault").isNull(), 0).otherwise(col("bit"))).alias("failed")
        )
        .groupBy(*group_cols, "failed")
        .count()
    )
    rule_sets = rules_with_bits.bounding(
        rules_with_bits.rows.select("spec_name", *mask_cols).distinct()
    )

    def count_records_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    was_accepted = col("was_accepted")
    is_accepted = col("failed").bitwiseAND(col("bit")) == 0
    grouped = lookup(outcomes, rule_sets, ["mask_no"]).groupBy("spec_name", "feed")
    return grouped.agg(
        count_records_where(was_accepted & is_accepted).alias("still_accepted"),
        count_records_where(~was_accepted & is_accepted).alias("newly_accepted"),
        count_records_where(was_accepted & ~is_accepted).alias("newly_rejected"),
        count_records_where(~was_accepted & ~is_accepted).alias("still_rejected"),
    )
