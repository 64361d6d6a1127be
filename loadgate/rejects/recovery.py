"""Recover rejected records using other deliveries of the same film."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from loadgate.datasets.movies import CAPTURE_ORDER, FILM_KEY, validate_deliveries
from loadgate.functions.numbers import finite_or_null
from loadgate.functions.text import is_blank
from loadgate.functions.times import seconds_between
from loadgate.operators.ordered import (
    next_non_null,
    with_window_aggregates,
    previous_non_null,
)
from loadgate.operators.validation import Validation, keep

FILLABLE = ("revenue_millions", "metascore")


def _build_film_timeline(validation: Validation, *extra_cols: Column) -> DataFrame:
    """Return distinct records with a capture time and a valid film key, ignoring other errors."""
    has_valid_key = (
        validation.message("title").isNull()
        & validation.message("release_year").isNull()
    )
    records = keep(validation.rows.where(col("captured_at").isNotNull()), has_valid_key)
    return records.select(
        *CAPTURE_ORDER, *validation.values(*FILM_KEY), *extra_cols
    ).distinct()


def forward_fill(
    deliveries: DataFrame, fields: tuple[str, ...] = FILLABLE
) -> DataFrame:
    """For each blank cell in ``fields``, return the film's last valid value captured before it.

    The donor record may come from any feed and have errors in other fields. If there is no donor,
    ``filled_value`` and ``donor_id`` are null.
    """
    validation = validate_deliveries(deliveries)
    records = _build_film_timeline(
        validation,
        *(is_blank(col(name)).alias(f"lacks_{name}") for name in fields),
        *(
            when(
                validation.message(n).isNull(), finite_or_null(validation.value(n))
            ).alias(n)
            for n in fields
        ),
    )

    def build_donor_struct(name: str) -> Column:
        value = col(name).cast("double").alias("filled_value")
        return when(
            value.isNotNull(), struct(value, col("record_id").alias("donor_id"))
        )

    def build_fill_struct(name: str) -> Column:
        return struct(
            lit(name).alias("field_name"),
            col(f"lacks_{name}").alias("is_blank"),
            col(f"donor_of_{name}").alias("donor"),
        )

    donors = {
        f"donor_of_{name}": previous_non_null(build_donor_struct(name))
        for name in fields
    }
    return (
        with_window_aggregates(records, FILM_KEY, CAPTURE_ORDER, **donors)
        .select("record_id", inline(array(*map(build_fill_struct, fields))))
        .where("is_blank")
        .select("record_id", "field_name", "donor.*")
    )


def compute_time_to_repair(deliveries: DataFrame) -> DataFrame:
    """For each rejected record, return the film's next valid record and the seconds elapsed."""
    validation = validate_deliveries(deliveries)
    records = _build_film_timeline(validation, validation.is_valid.alias("is_valid"))
    next_valid = next_non_null(when(col("is_valid"), struct(*CAPTURE_ORDER)))
    return (
        with_window_aggregates(records, FILM_KEY, CAPTURE_ORDER, repair=next_valid)
        .where(~col("is_valid"))
        .select(
            "record_id",
            *FILM_KEY,
            col("repair.record_id").alias("repaired_by"),
            seconds_between("captured_at", "repair.captured_at").alias("wait_seconds"),
        )
    )
