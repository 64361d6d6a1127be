"""Compute exact profiles of raw text columns and infer a draft spec from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, struct, try_divide, when

from loadgate.functions import text
from loadgate.functions.numbers import (
    ceil_div,
    finite_or_null,
    strict_integer,
    strict_number,
)
from loadgate.operators.cells import count_cell_values, include_empty_columns, melt
from loadgate.operators.ranking import quantile, compute_order_statistics
from loadgate.sources.scratch import snapshot
from loadgate.spec import DatasetSpec, Field, Rule, Source

# A type is inferred if at least TYPE_PERCENT of a column's non-blank cells parse as that type.
# A column is required if at most BLANK_PERCENT of its cells are blank.
TYPE_PERCENT = 90
BLANK_PERCENT = 2


def _sum_occurrences_if(condition: Column) -> Column:
    return F.sum(when(condition, col("occurrences")).otherwise(0))


def profile_columns(df: DataFrame, column_names: list[str]) -> DataFrame:
    """Profile each column's completeness, padding, cardinality, length and most frequent value."""
    cell = col("cell")
    occurrences = col("occurrences")
    stripped_length = col("stripped_length")
    length = col("length")
    count_exprs = {
        "row_count": F.sum(occurrences),
        "null_cells": _sum_occurrences_if(cell.isNull()),
        "blank_cells": _sum_occurrences_if(stripped_length == 0),
        "padded_cells": _sum_occurrences_if(
            (stripped_length > 0) & (stripped_length < length)
        ),
        "distinct_values": count(cell),
    }
    mean_length = try_divide(
        F.sum(length * occurrences), _sum_occurrences_if(cell.isNotNull())
    )
    most_frequent = F.min(
        when(cell.isNotNull(), struct(-occurrences, cell, occurrences))
    )
    profiles = (
        count_cell_values(df, column_names)
        .withColumns(
            {"length": F.length(cell), "stripped_length": F.length(text.strip(cell))}
        )
        .groupBy("field_name")
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            F.min(length).alias("min_length"),
            F.max(length).alias("max_length"),
            mean_length.alias("mean_length"),
            most_frequent["cell"].alias("top_value"),
            most_frequent["occurrences"].alias("top_count"),
        )
    )
    return include_empty_columns(profiles, column_names).fillna(0, list(count_exprs))


def profile_formats(
    df: DataFrame, column_names: list[str], group_col: str
) -> DataFrame:
    """Return each column's format patterns per group, with their proportions and an example."""
    cell = text.or_empty("cell")
    pattern_counts = (
        count_cell_values(df, column_names, group_col)
        .groupBy(group_col, "field_name", text.shape(cell).alias("shape"))
        .agg(F.sum("occurrences").alias("cell_count"), F.min(cell).alias("example"))
    )
    proportion = (col("cell_count") / col("count")).alias("share")
    return pattern_counts.join(df.groupBy(group_col).count(), group_col).select(
        group_col, "field_name", "shape", "cell_count", proportion, "example"
    )


def _count_parse_results(df: DataFrame, column_names: list[str]) -> DataFrame:
    """Count cells by parse result rather than raw text to avoid shuffling long strings."""
    cell, value = col("cell"), col("value")
    is_integer = (value.isNotNull() & strict_integer(cell).isNotNull()).alias(
        "is_integer"
    )
    return (
        melt(df, column_names)
        .withColumn("value", strict_number(cell))
        .groupBy("field_name", value, is_integer, text.is_blank(cell).alias("is_blank"))
        .agg(count("*").alias("occurrences"))
    )


def _infer_types(parse_counts: DataFrame) -> DataFrame:
    non_blank_count = _sum_occurrences_if(~col("is_blank"))
    blank_count = _sum_occurrences_if(col("is_blank"))

    def meets_threshold(condition: Column) -> Column:
        return (non_blank_count > 0) & (
            100 * _sum_occurrences_if(condition) >= TYPE_PERCENT * non_blank_count
        )

    value_type = when(meets_threshold(col("is_integer")), "integer")
    return parse_counts.groupBy("field_name").agg(
        value_type.when(meets_threshold(col("value").isNotNull()), "number").alias(
            "value_type"
        ),
        (100 * blank_count <= BLANK_PERCENT * (non_blank_count + blank_count)).alias(
            "is_required"
        ),
    )


def infer_rules(df: DataFrame, column_names: list[str]) -> DataFrame:
    """Infer each column's type, whether it is required, and its 1st and 99th percentile bounds."""
    parse_counts = snapshot(_count_parse_results(df, column_names)).rows
    column_types = _infer_types(parse_counts)

    value_type = col("value_type")
    is_finite = finite_or_null(col("value")).isNotNull()
    matches_type = (value_type == "number") | (
        (value_type == "integer") & col("is_integer")
    )
    numeric_df = parse_counts.join(broadcast(column_types), "field_name").where(
        matches_type
    )
    quantiles = {
        "lower_bound": quantile(1, 100),
        "upper_bound": lambda n: n + 1 - ceil_div(n, 100),
    }
    bounds = compute_order_statistics(
        numeric_df.where(is_finite), ["field_name"], "value", quantiles, "occurrences"
    )
    rules = column_types.join(bounds.drop("value_count"), "field_name", "left")
    return include_empty_columns(rules, column_names).fillna(
        {"value_type": "text", "is_required": True}
    )


def build_draft_spec(
    name: str, source: Source, column_names: list[str], inferred_rules: DataFrame
) -> DatasetSpec:
    """Build a draft spec for manual review from the given columns' inferred rules."""
    rules_by_column = {
        row.field_name: row for row in inferred_rules.take(len(column_names))
    }
    columns, rules = [], []
    for row in (rules_by_column[column] for column in column_names):
        lower, upper = row.lower_bound, row.upper_bound
        needs_long = row.value_type == "integer" and max(-lower, upper) >= 2**31
        columns.append(Field(row.field_name, "long" if needs_long else row.value_type))
        rules.append(
            Rule(row.field_name, row.is_required, minimum=lower, maximum=upper)
        )
    return DatasetSpec(name, tuple(columns), tuple(rules), source=source)
