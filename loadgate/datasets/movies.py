"""Movie dataset definitions and shared transformations over its deliveries.

*Deliveries* are the raw records ingested from the feeds: the twelve movie columns as strings
under their staging names, plus ``record_id``, ``source_file``, ``feed``, ``captured_at`` and
``arrived_at``. Rows with the same ``record_id`` are duplicates of one record. A *film* is
identified by its title and release year.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct

from loadgate.datasets import load_packaged_spec
from loadgate.functions.numbers import finite_or_null
from loadgate.operators.cells import melt
from loadgate.operators.validation import Validation
from loadgate.spec import LENIENT, STRICT

STRICT_MOVIES = load_packaged_spec("movies_strict")
LENIENT_MOVIES = load_packaged_spec("movies_lenient")
SPECS = {STRICT: STRICT_MOVIES, LENIENT: LENIENT_MOVIES}

COLUMNS = STRICT_MOVIES.names
HEADERS = dict(zip(COLUMNS, STRICT_MOVIES.headers, strict=True))
TEXT_COLUMNS = [field.name for field in STRICT_MOVIES.columns if field.type == "text"]
NUMERIC_COLUMNS = [name for name in COLUMNS if name not in TEXT_COLUMNS]
CHECKED_COLUMNS = [rule.column for rule in STRICT_MOVIES.rules]
MEASURES = ["runtime_minutes", "rating", "votes", "revenue_millions", "metascore"]

FILM_KEY = ["title", "release_year"]
FILM_DETAIL_COLUMNS = [name for name in COLUMNS if name not in FILM_KEY]
CAPTURE_ORDER = ["captured_at", "record_id"]

DELIVERY_SCHEMA = (
    "record_id bigint, source_file string, feed string, captured_at timestamp, "
    "arrived_at timestamp, " + ", ".join(f"{name} string" for name in COLUMNS)
)


def validate_deliveries(deliveries: DataFrame, profile: str = STRICT) -> Validation:
    """Apply a profile's eight movie validation rules to rows with staging column names."""
    return Validation(deliveries, SPECS[profile].by_name())


def validate_both_profiles(deliveries: DataFrame) -> tuple[Validation, Validation]:
    """Run strict and lenient validation in one scan; the lenient ``rows`` hold both results."""
    strict = validate_deliveries(deliveries, STRICT)
    return strict, validate_deliveries(strict.rows, LENIENT)


def select_valid_values(
    deliveries: DataFrame, names: list[str], *passthrough: Column | str
) -> DataFrame:
    """Select typed columns ``names`` from rows where they are valid, ignoring other errors."""
    return Validation(deliveries, STRICT_MOVIES.only(*names).by_name()).clean(
        *passthrough
    )


def with_source_headers(deliveries: DataFrame, *passthrough: Column | str) -> DataFrame:
    """Select ``passthrough``, then the twelve movie columns renamed to their source headers."""
    return deliveries.select(
        *passthrough, *(col(name).alias(header) for name, header in HEADERS.items())
    )


def latest_record(*columns: Column | str) -> Column:
    """Aggregate to a struct of the latest record's columns; null capture times sort first."""
    return max_by(struct(*columns), struct(*CAPTURE_ORDER))


def unpivot_finite_measures(typed_df: DataFrame, *passthrough: str) -> DataFrame:
    """Unpivot the finite measures of typed movie rows into ``field_name`` and ``field_value``."""
    measures_df = typed_df.withColumns(
        {name: finite_or_null(col(name).cast("double")) for name in MEASURES}
    )
    return melt(measures_df, MEASURES, *passthrough, into="field_value").dropna(
        subset=["field_value"]
    )
