"""Suggest repairs for unfixed rejects, based on past manual fixes.

Two repair methods are learned from past fixes that made their cell valid:

``rewrite``
    Cells with the same pattern in a column tend to need the same fix. A rewrite template is the
    fixed value with each digit group replaced by its position in the invalid value: ``7,4`` and
    ``7.4`` give the template ``{1}.{2}`` for the pattern ``9,9``.
``same_film``
    The corrected value from one reject is reused for that column in other rejects of the same
    film. This covers blank cells. Ranks are excluded because they are specific to a delivery.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    format_string,
    get,
    lit,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    transform,
    when,
)

from loadgate.datasets import movies
from loadgate.datasets.movies import CHECKED_COLUMNS, FILM_KEY, HEADERS, STRICT_MOVIES
from loadgate.functions import text
from loadgate.operators.joins import lookup
from loadgate.operators.validation import keep
from loadgate.rejects.payloads import unpack_payloads
from loadgate.rejects.upkeep import get_latest_fixes
from loadgate.sources.scratch import SizedDataFrame, snapshot

_CELL_KEYS = ["reject_id", "header_name"]
_PATTERN_KEYS = ["header_name", "shape"]
_FILM_CELL_KEYS = ["header_name", *FILM_KEY]


def _extract_digit_groups(cell: Column) -> Column:
    return regexp_extract_all(cell, lit("[0-9]+"), 0)


def _infer_rewrite_template(original: Column, fixed: Column) -> Column:
    """Infer a rewrite template; null if the fix has no digit groups, or new or repeated ones."""

    def to_placeholder(token: Column) -> Column:
        position = array_position(_extract_digit_groups(original), token)
        return when(token.rlike("[0-9]"), format_string("{%d}", position)).otherwise(
            token
        )

    tokens = regexp_extract_all(fixed, lit("[0-9]+|[^0-9]+"), 0)
    template = array_join(transform(tokens, to_placeholder), "")
    has_new_or_repeated_group = template.rlike(r"\{0\}|(\{[0-9]+\}).*\1")
    return when(template.contains("{") & ~has_new_or_repeated_group, template)


def _apply_rewrite_template(original: Column, template: Column) -> Column:
    def fill_placeholder(token: Column, index: Column) -> Column:
        digit_group = get(_extract_digit_groups(original), token.try_cast("int") - 1)
        return when(index.bitwiseAND(1) == 1, digit_group).otherwise(token)

    return array_join(transform(split(template, "[{}]"), fill_placeholder), "")


def _filter_valid_repairs(cells: DataFrame) -> DataFrame:
    """Keep the rows whose ``new_value`` passes the strict rule of their ``header_name``."""
    header_matches = {
        name: col("header_name") == HEADERS[name] for name in CHECKED_COLUMNS
    }
    value_columns = (
        when(matches, col("new_value")).alias(name)
        for name, matches in header_matches.items()
    )
    validated = movies.validate_deliveries(
        cells.select(struct("*").alias("row"), "header_name", *value_columns)
    )
    pass_conditions = (
        matches & validated.message(name).isNull()
        for name, matches in header_matches.items()
    )
    return keep(validated.rows, reduce(or_, pass_conditions)).select("row.*")


def _get_invalid_cells(rejects: DataFrame) -> DataFrame:
    """Return each cell that fails strict validation, with its pattern and film key, if valid."""
    validated = movies.validate_deliveries(
        keep(unpack_payloads(rejects, "reject_id"), col("is_readable"))
    )
    film_key = (
        when(validated.message(name).isNull(), validated.value(name)).alias(name)
        for name in FILM_KEY
    )
    header_map = map_from_arrays(lit(list(HEADERS)), lit(list(HEADERS.values())))
    cell = text.or_empty("cell")
    return validated.failures("reject_id", *film_key).select(
        "reject_id",
        *FILM_KEY,
        header_map[col("field_name")].alias("header_name"),
        cell.alias("cell"),
        regexp_replace(text.strip(cell), "[0-9]+", "9").alias("shape"),
    )


def _majority_vote(
    fixes: DataFrame, keys: list[str], value_column: str
) -> SizedDataFrame:
    """Return the most frequent value per key, with its ``support`` and ``confidence``.

    Confidence is the support divided by the key's fix count plus one, so that a single fix does
    not give full confidence.
    """
    votes = fixes.dropna(subset=keys).groupBy(*keys, value_column).count()
    top_vote = F.max(when(col(value_column).isNotNull(), struct("count", value_column)))
    top_values = votes.groupBy(*keys).agg(
        top_vote[value_column].alias(value_column),
        top_vote["count"].alias("support"),
        (top_vote["count"] / (F.sum("count") + 1)).alias("confidence"),
    )
    return snapshot(top_values.dropna(subset=value_column))


def suggest_repairs(
    rejects: DataFrame, fixes: DataFrame, min_confidence: float = 0.25
) -> DataFrame:
    """Return the highest-confidence valid repair for each invalid cell in rejects with no fixes."""
    invalid_cells = snapshot(_get_invalid_cells(rejects)).rows
    fixed_cells = invalid_cells.join(get_latest_fixes(fixes, STRICT_MOVIES), _CELL_KEYS)
    valid_fixes = snapshot(
        _filter_valid_repairs(
            fixed_cells.withColumn("new_value", text.strip(col("new_value")))
        ).withColumn("rewrite", _infer_rewrite_template(col("cell"), col("new_value")))
    ).rows

    unfixed_cells = invalid_cells.join(
        fixes.select("reject_id").distinct(), "reject_id", "left_anti"
    )
    rewrite_repairs = lookup(
        unfixed_cells,
        _majority_vote(valid_fixes, _PATTERN_KEYS, "rewrite"),
        _PATTERN_KEYS,
    ).withColumns(
        {
            "new_value": _apply_rewrite_template(col("cell"), col("rewrite")),
            "method": lit("rewrite"),
        }
    )
    film_fixes = valid_fixes.where(col("header_name") != HEADERS["rank_num"])
    film_repairs = lookup(
        unfixed_cells,
        _majority_vote(film_fixes, _FILM_CELL_KEYS, "new_value"),
        _FILM_CELL_KEYS,
    )
    candidates = _filter_valid_repairs(rewrite_repairs.drop("rewrite")).unionByName(
        film_repairs.withColumn("method", lit("same_film"))
    )
    suggestion = col("new_value").alias("suggested_value")
    best_candidate = F.max(struct("confidence", "support", "method", suggestion))
    return (
        candidates.where(col("confidence") >= min_confidence)
        .groupBy(*_CELL_KEYS, "cell")
        .agg(best_candidate.alias("best"))
        .select(*_CELL_KEYS, "cell", "best.*")
        .select(
            *_CELL_KEYS, "cell", "suggested_value", "method", "confidence", "support"
        )
    )
