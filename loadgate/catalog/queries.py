"""Catalogue jobs and reports that run against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from loadgate.catalog import claims, credits, films, screening, spellings, standouts
from loadgate.settings import TABLES
from loadgate.sources.tables import (
    create_empty_warehouse,
    read_table,
    create_sandbox_warehouse,
)


def dedupe_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates added by reruns from a sandbox copy of the staging table."""
    warehouse = create_sandbox_warehouse(spark, data_dir, {TABLES.staging: None})
    films.remove_exact_duplicates(warehouse)
    return warehouse.read(TABLES.staging)


def film_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalogue, with one row per film, from the keyless staging table."""
    return films.build_catalog(
        read_table(spark, data_dir, TABLES.staging), create_empty_warehouse(spark)
    )


def upsert_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalogue and upsert the deliveries into it."""
    warehouse = create_empty_warehouse(spark)
    films.build_catalog(read_table(spark, data_dir, TABLES.staging), warehouse)
    merged = films.merge_deliveries(
        read_table(spark, data_dir, "raw_movies"), warehouse
    )
    return merged.drop("captured_at")


def movie_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history of rating, revenue and metascore for each feed and film."""
    return claims.write_history(
        read_table(spark, data_dir, "raw_movies"), create_empty_warehouse(spark)
    )


def golden_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each film's static attributes by majority vote across feeds, and list conflicts."""
    return claims.resolve_attributes_by_majority(
        read_table(spark, data_dir, "raw_movies")
    )


def feed_trust_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the reliability of each feed's ratings."""
    return claims.compute_trust_scores(read_table(spark, data_dir, "raw_movies"))


def similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate pairs of staged films, allowing a title typo or a year off by one."""
    return spellings.find_similar_pairs(read_table(spark, data_dir, TABLES.staging))


def film_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the variants of each staged film and assign a canonical title and year."""
    return spellings.cluster_similar_films(read_table(spark, data_dir, TABLES.staging))


def split_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the link tables from films to their genres, directors and actors."""
    return credits.write_link_tables(
        films.read_films(spark, data_dir), create_empty_warehouse(spark)
    )


def genre_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise film counts, scores and revenue by genre and year."""
    return credits.summarise_genres_by_year(films.read_films(spark, data_dir))


def career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute career statistics for each director and actor."""
    return credits.summarise_careers(films.read_films(spark, data_dir))


def top_films_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten top-rated films of each year."""
    return standouts.top_rated_per_year(films.read_films(spark, data_dir))


def numeric_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged values that pass the fixed range checks but are outliers for their decade."""
    return standouts.find_outliers(films.read_films(spark, data_dir))


def approx_already_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check incoming films against a Bloom filter built from the staging table."""
    warehouse = create_empty_warehouse(spark)
    screening.write_staged_bloom_filter(
        read_table(spark, data_dir, TABLES.staging), warehouse
    )
    return screening.screen_incoming(
        read_table(spark, data_dir, "raw_movies"), warehouse
    )
