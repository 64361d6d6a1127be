"""Flag multivariate outliers: films whose measures are individually valid but jointly unlikely."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, covar_samp, lit, log1p, when

from loadgate.datasets.movies import FILM_KEY, MEASURES
from loadgate.functions.numbers import finite_or_null
from loadgate.sources.scratch import snapshot

# The 99.9th percentile of the chi-squared distribution with five degrees of freedom.
ANOMALY_THRESHOLD = 20.5

_LOG_SCALE_COLUMNS = ("votes", "revenue_millions")
_SINGULARITY_TOLERANCE = 1e-12


def _whitening_matrix(covariance: np.ndarray) -> np.ndarray | None:
    """Return the whitening matrix, or None if the covariance is singular or not finite.

    Singularity is checked on the correlation matrix, so that the check is scale-invariant.
    """
    if not np.isfinite(covariance).all() or (np.diag(covariance) <= 0).any():
        return None
    stddevs = np.sqrt(np.diag(covariance))
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(stddevs, stddevs))
    if eigenvalues.min() < _SINGULARITY_TOLERANCE:
        return None
    return (eigenvectors / np.sqrt(eigenvalues)).T / stddevs


def score_anomalies(films: DataFrame, limit: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Score films with complete measures by squared Mahalanobis distance from their mean.

    Only the five means and their covariances are collected to the driver, in one aggregation.
    """
    cleaned_measures = {
        n: when(col(n) >= 0, finite_or_null(col(n).cast("double"))) for n in MEASURES
    }
    features_df = (
        films.select(*FILM_KEY, *MEASURES).withColumns(cleaned_measures).dropna()
    )
    features_df = snapshot(
        features_df.withColumns({name: log1p(name) for name in _LOG_SCALE_COLUMNS})
    ).rows

    means, covariance = features_df.agg(
        array(*map(avg, MEASURES)),
        array(*(array(*(covar_samp(a, b) for b in MEASURES)) for a in MEASURES)),
    ).first()
    anomaly_score = lit(None).cast("double")
    if (whitening := _whitening_matrix(np.array(covariance, dtype=float))) is not None:
        deviations = [
            col(name) - mean for name, mean in zip(MEASURES, means, strict=True)
        ]
        anomaly_score = sum(
            sum(
                weight * deviation
                for weight, deviation in zip(axis, deviations, strict=True)
            )
            ** 2
            for axis in whitening.tolist()
        )
    is_implausible = (col("misfit") > limit).eqNullSafe(True)
    return features_df.select(*FILM_KEY, anomaly_score.alias("misfit")).withColumn(
        "is_implausible", is_implausible
    )
