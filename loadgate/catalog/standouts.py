"""Find the top-rated films per year and numeric outliers per decade."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, desc, lit, pmod, when

from loadgate.datasets.movies import FILM_KEY, MEASURES, unpivot_finite_measures
from loadgate.functions.numbers import finite_or_null
from loadgate.operators.joins import lookup
from loadgate.operators.ranking import (
    quantile,
    top_n_per_group,
    compute_order_statistics,
)
from loadgate.sources.scratch import snapshot


def top_rated_per_year(
    films: DataFrame, limit: int = 10, min_votes: int = 1000
) -> DataFrame:
    """Return each year's top-rated films with at least ``min_votes``, breaking ties by votes."""
    rated = films.where(
        finite_or_null(col("rating")).isNotNull() & (col("votes") >= min_votes)
    )
    order = [desc("rating"), desc("votes"), asc("title")]
    return top_n_per_group(rated, ["release_year"], order, limit).select(
        "release_year", "place", "title", "director", "rating", "votes"
    )


def find_outliers(
    films: DataFrame, iqr_multiplier: float = 3.0, min_values: int = 20
) -> DataFrame:
    """Return measures more than ``iqr_multiplier`` IQRs outside their decade's quartiles."""
    year = col("release_year").cast("bigint")
    decade = (year - pmod(year, lit(10))).alias("decade")
    values = unpivot_finite_measures(
        snapshot(films.select(*FILM_KEY, decade, *MEASURES)).rows, *FILM_KEY, "decade"
    )

    group_keys = ["decade", "field_name"]
    positions = {"q1": quantile(1, 4), "q3": quantile(3, 4)}
    quartiles = compute_order_statistics(values, group_keys, "field_value", positions)
    eligible_quartiles = snapshot(quartiles.where(col("value_count") >= min_values))

    value = col("field_value")
    q1 = col("q1")
    q3 = col("q3")
    margin = iqr_multiplier * (q3 - q1)
    side = when(value < q1 - margin, "low").when(value > q3 + margin, "high")
    return (
        lookup(values, eligible_quartiles, group_keys)
        .select(*FILM_KEY, "field_name", value, q1, q3, side.alias("side"))
        .where(col("side").isNotNull())
    )
