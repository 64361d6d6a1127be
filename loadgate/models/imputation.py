"""Impute revenue and metascore for records rejected only because those values are missing.

Valid records from every fifth release year form the holdout set: they are excluded from training
and returned with their actual value so that the predictions can be evaluated.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    nanvl,
    rint,
    when,
)

from loadgate.datasets.movies import FILM_KEY, MEASURES, validate_deliveries
from loadgate.functions.numbers import finite_or_null
from loadgate.functions.text import is_blank
from loadgate.models.roles import HOLDOUT, MISSING, TRAINING, assign_split_by_year
from loadgate.operators.joins import lookup
from loadgate.operators.validation import keep
from loadgate.sources.scratch import snapshot

_BIN_WIDTH = 0.01
# The error that halves a record's weight, in units of the median absolute error. Equivalent to
# three standard deviations for normally distributed errors.
_OUTLIER_SCALE = 4.5


@dataclass(frozen=True)
class Estimate:
    """A prediction, with lower and upper offsets that cover 80% of the training residuals."""

    value: Column
    below: float = 0.0
    above: float = 0.0


def _records(
    deliveries: DataFrame, target: str, may_also_lack: tuple[str, ...] = ()
) -> DataFrame:
    """Return distinct records that are valid or only missing the target, with a ``row_role``."""
    validated = validate_deliveries(deliveries)
    is_imputable = is_blank(col(target))
    for rule in validated.spec.rules:
        if rule.column != target:
            is_allowed_blank = (
                is_blank(col(rule.column)) if rule.column in may_also_lack else False
            )
            is_imputable &= validated.message(rule.column).isNull() | is_allowed_blank
    is_labelled = (
        validated.is_valid & finite_or_null(validated.value(target)).isNotNull()
    )
    role = when(
        is_labelled, assign_split_by_year(validated.value("release_year"))
    ).when(is_imputable, MISSING)
    records = keep(
        validated.rows.withColumn("row_role", role), col("row_role").isNotNull()
    )
    typed_df = records.select(
        "record_id", "row_role", *validated.values(*FILM_KEY, *MEASURES)
    )
    return snapshot(typed_df.distinct()).rows


def _features(mean_rating: float, extra_features: list[str]) -> list[Column]:
    log_votes = log1p("votes")
    rating = nanvl("rating", lit(mean_rating))
    raw_features = map(col, ["runtime_minutes", "release_year", *extra_features])
    return [log_votes, log_votes**2, rating, *raw_features]


def _weighted_quantiles(
    df: DataFrame, value: Column, *probabilities: float
) -> list[float]:
    """Compute weighted quantiles to the nearest ``_BIN_WIDTH`` from a histogram of all rows.

    Labels are scores or logarithms, so labels and residuals span a bounded number of bins.
    """
    histogram = df.groupBy(rint(value / _BIN_WIDTH).alias("step")).agg(F.sum("weight"))
    bins, weights = (
        column.to_numpy() for column in histogram.toArrow().sort_by("step").columns
    )
    indices = np.searchsorted(
        np.cumsum(weights), np.multiply(probabilities, weights.sum())
    )
    return (bins[indices] * _BIN_WIDTH).tolist()


def _fit_least_squares(training_df: DataFrame, features: list[Column]) -> Column:
    inputs = {f"x{i}": feature for i, feature in enumerate(features)}
    assembler = VectorAssembler(inputCols=list(inputs), outputCol="features")
    regression = LinearRegression(solver="normal", regParam=1e-4, weightCol="weight")
    model = regression.fit(assembler.transform(training_df.withColumns(inputs)))
    terms = zip(model.coefficients.toArray().tolist(), features, strict=True)
    return sum(
        (coefficient * feature for coefficient, feature in terms), lit(model.intercept)
    )


def _weighted_examples(records: DataFrame, label: Column) -> DataFrame:
    """Return training records with weights summing to 1 per film, regardless of redeliveries."""
    training_df = records.where(col("row_role") == TRAINING).withColumn("label", label)
    weights = snapshot(
        training_df.groupBy(*FILM_KEY).agg((1 / count("*")).alias("weight"))
    )
    weighted_df = lookup(training_df, weights, FILM_KEY)
    return snapshot(
        weighted_df.select("label", "weight", "release_year", *MEASURES)
    ).rows


def _fit_robust_regression(
    records: DataFrame, label: Column, extra_features: list[str]
) -> Estimate:
    """Fit a linear model, then refit it with outliers in the source data down-weighted.

    Predictions are clamped to the label range. Returns a constant unless two labels differ.
    """
    training_df = _weighted_examples(records, label)
    summary = training_df.agg(
        F.min("label"), F.max("label"), avg(finite_or_null(col("rating")))
    )
    min_label, max_label, mean_rating = summary.first()
    if min_label == max_label:
        return Estimate(lit(min_label or 0.0))

    features = _features(mean_rating or 0.0, extra_features)
    abs_error = F.abs(
        col("label")
        - _clamp(_fit_least_squares(training_df, features), min_label, max_label)
    )
    (median_error,) = _weighted_quantiles(training_df, abs_error, 0.5)
    robust_weight = 1 / (
        1 + (abs_error / (_OUTLIER_SCALE * max(median_error, _BIN_WIDTH))) ** 4
    )
    reweighted_df = training_df.withColumn("weight", col("weight") * robust_weight)
    prediction = _clamp(
        _fit_least_squares(reweighted_df, features), min_label, max_label
    )
    lower_offset, upper_offset = _weighted_quantiles(
        training_df, col("label") - prediction, 0.1, 0.9
    )
    return Estimate(prediction, min(lower_offset, 0.0), max(upper_offset, 0.0))


def _clamp(value: Column, lower: float, upper: float) -> Column:
    return least(greatest(value, lit(lower)), lit(upper))


def _with_estimates(records: DataFrame, target: str, **estimates: Column) -> DataFrame:
    scoring_df = records.where(col("row_role").isin(HOLDOUT, MISSING))
    columns = (value.alias(name) for name, value in estimates.items())
    return scoring_df.select(
        "record_id", "row_role", col(target).alias("actual"), *columns
    )


def estimate_revenue(deliveries: DataFrame) -> DataFrame:
    """Predict revenue from a record's other numeric fields, fitting on a log scale."""
    records = _records(deliveries, "revenue_millions")
    estimate = _fit_robust_regression(records, log1p("revenue_millions"), ["metascore"])
    return _with_estimates(records, "revenue_millions", predicted=expm1(estimate.value))


def estimate_metascore(deliveries: DataFrame) -> DataFrame:
    """Predict the metascore with an 80% interval. Revenue is often missing too, so is not used."""
    records = _records(deliveries, "metascore", may_also_lack=("revenue_millions",))
    estimate = _fit_robust_regression(records, col("metascore"), [])
    return _with_estimates(
        records,
        "metascore",
        predicted=estimate.value,
        range_low=_clamp(estimate.value + estimate.below, 0.0, 100.0),
        range_high=_clamp(estimate.value + estimate.above, 0.0, 100.0),
    )
