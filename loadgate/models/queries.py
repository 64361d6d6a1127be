"""Entry points that train and apply the models on the tables in a data directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from loadgate.catalog.films import read_films
from loadgate.datasets.movies import STRICT_MOVIES
from loadgate.models import (
    columns,
    failure_clusters,
    genres,
    imputation,
    plausibility,
    repairs,
)
from loadgate.sources.tables import read_table

UPLOAD_HOLDOUT_FROM = datetime(2025, 4, 22, tzinfo=UTC)


def impute_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue for records rejected only for missing it, and for holdout records."""
    return imputation.estimate_revenue(read_table(spark, data_dir, "raw_movies"))


def impute_metascore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate missing metascores, with a prediction interval."""
    return imputation.estimate_metascore(read_table(spark, data_dir, "raw_movies"))


def predict_missing_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre from the description for staged films that have no genre."""
    return genres.predict_genres(read_films(spark, data_dir))


def match_unknown_columns(
    spark: SparkSession, data_dir: str, holdout_from: datetime = UPLOAD_HOLDOUT_FROM
) -> DataFrame:
    """Match each upload column with an unknown name to the most likely movie schema column."""
    uploads = read_table(spark, data_dir, "movie_files")
    return columns.predict_column_headers(uploads, STRICT_MOVIES, holdout_from)


def implausible_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute multivariate anomaly scores for the staged films."""
    return plausibility.score_anomalies(read_films(spark, data_dir))


def cluster_file_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group delivered files into up to eight clusters by failure pattern."""
    return failure_clusters.cluster_files(read_table(spark, data_dir, "raw_movies"))


def suggest_cell_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest repairs for rejects that have no manual fix yet."""
    fixes = read_table(spark, data_dir, "reject_fixes")
    return repairs.suggest_repairs(read_table(spark, data_dir, "stg_rejects"), fixes)
