"""Build link tables and summary statistics for genres, directors and actors."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    create_map,
    explode,
    lit,
    posexplode,
    split,
    struct,
    when,
)

from loadgate.datasets.movies import FILM_KEY
from loadgate.functions.numbers import finite_or_null
from loadgate.functions.text import distinct_names
from loadgate.sources.store import Route
from loadgate.sources.warehouse import Warehouse

GENRE = "genre"
DIRECTOR = "director"
ACTOR = "actor"
CREDIT_TYPES = (GENRE, DIRECTOR, ACTOR)


def credit_names(kind: str) -> Column:
    """Return the distinct names for a credit type in source order. ``director`` is never split."""
    if kind == DIRECTOR:
        return distinct_names(array("director"))
    return distinct_names(split("genre" if kind == GENRE else "actors", ","))


def explode_credits(
    films: DataFrame, kinds: tuple[str, ...], *extra_cols: str
) -> DataFrame:
    """Return one row per film, credit type and name, with its 1-based position as ``place``."""
    names_by_kind = create_map(
        *(part for kind in kinds for part in (lit(kind), credit_names(kind)))
    )
    return (
        films.select(
            *FILM_KEY, *extra_cols, explode(names_by_kind).alias("credit_kind", "names")
        )
        .select("*", posexplode("names").alias("index", "credit_name"))
        .select(
            *FILM_KEY,
            *extra_cols,
            "credit_kind",
            "credit_name",
            (col("index") + 1).alias("place"),
        )
    )


def write_link_tables(films: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite ``film_genres``, ``film_directors`` and ``film_actors``, and return their union."""
    columns = {name: col(name) for name in (*FILM_KEY, "credit_name", "place")}
    routes = {
        f"film_{kind}s": Route(col("credit_kind") == kind, columns)
        for kind in CREDIT_TYPES
    }
    with warehouse.change() as txn:
        txn.clear(*routes)
        written = txn.append_routed(explode_credits(films, CREDIT_TYPES), routes)
    tables = (
        links.rows.select(
            *FILM_KEY, lit(kind).alias("credit_kind"), "credit_name", "place"
        )
        for kind, links in zip(CREDIT_TYPES, written.values(), strict=True)
    )
    return reduce(DataFrame.union, tables)


def summarise_genres_by_year(films: DataFrame) -> DataFrame:
    """Aggregate film count, audience and critic scores, their gap, and revenue by genre and year.

    Each metric ignores films where one of its inputs is null or non-finite.
    """
    rating = finite_or_null(col("rating"))
    metascore = finite_or_null(col("metascore"))
    weight = when(rating.isNotNull() & (col("votes") > 0), col("votes"))
    genres = explode_credits(
        films, (GENRE,), "rating", "votes", "revenue_millions", "metascore"
    )
    return genres.groupBy(col("credit_name").alias("genre"), "release_year").agg(
        count("*").alias("films"),
        avg(rating).alias("mean_rating"),
        (F.sum(rating * weight) / F.sum(weight)).alias("vote_weighted_rating"),
        avg(metascore).alias("mean_metascore"),
        F.sum(finite_or_null(col("revenue_millions"))).alias("total_revenue"),
        avg(F.abs(metascore / 10 - rating)).alias("critic_gap"),
    )


def summarise_careers(films: DataFrame) -> DataFrame:
    """Aggregate film count, active years, rating, revenue and top title per director and actor."""
    rating = finite_or_null(col("rating"))
    top_rated = F.min(when(rating.isNotNull(), struct(-rating, "title")))
    people = explode_credits(films, (DIRECTOR, ACTOR), "rating", "revenue_millions")
    return people.groupBy("credit_kind", "credit_name").agg(
        count("*").alias("films"),
        F.min("release_year").alias("first_year"),
        F.max("release_year").alias("last_year"),
        avg(rating).alias("mean_rating"),
        F.sum(finite_or_null(col("revenue_millions"))).alias("total_revenue"),
        top_rated["title"].alias("best_title"),
    )
