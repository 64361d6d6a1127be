"""Find duplicate staged films by fuzzy matching on title and release year.

Two films are *similar* if their years differ by at most 1 and their titles, ignoring ASCII case,
are within Levenshtein distance 1 (one insertion, deletion or substitution).

Blocking avoids an all-pairs comparison. Each title is expanded into patterns with one wildcard
that either replaces a character or is inserted. Two titles share a pattern if and only if they
are at most one edit apart, so all titles in a block match, and the number of distinct titles per
block is bounded by the alphabet size.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from loadgate.datasets.movies import FILM_KEY
from loadgate.operators.graph import connected_components
from loadgate.operators.joins import lookup
from loadgate.sources.scratch import SizedDataFrame, snapshot

_SPELLING_KEY = ["folded", "release_year"]
_BLOCKING_KEY = ["before", "after"]


def _films_with_normalised_titles(staged: DataFrame) -> DataFrame:
    normalised_title = translate(
        "title", string.ascii_uppercase, string.ascii_lowercase
    )
    films = (
        staged.dropna(subset=FILM_KEY)
        .groupBy(*FILM_KEY)
        .agg(count("*").alias("staged_rows"))
    )
    return films.withColumn("folded", normalised_title)


def _assign_node_ids(films: DataFrame) -> SizedDataFrame:
    """Assign a ``node`` ID per normalised title and year, materialised to keep the IDs stable."""
    nodes = films.select(*_SPELLING_KEY).distinct()
    return snapshot(nodes.withColumn("node", monotonically_increasing_id()))


def _patterns(nodes: DataFrame) -> DataFrame:
    """Return one row per node and wildcard pattern, with the node's ``year``.

    A pattern is encoded as hashes of the prefix and suffix around its wildcard. Both are running
    XORs of characters hashed with their offset from the title's start or end, so the cost is linear
    in title length. A trailing sentinel allows a wildcard after the last character.
    """
    characters = posexplode(split(concat("folded", lit("$")), "")).alias(
        "at", "character"
    )
    year = col("release_year").cast("bigint")
    length = F.length("folded")
    char_hashes = (
        nodes.withColumns({"year": year, "length": length})
        .repartition("node")
        .select("node", "year", "length", characters)
        .withColumn("from_start", xxhash64("character", "at"))
        .withColumn("from_end", xxhash64("character", col("length") - col("at")))
    )
    title_window = Window.partitionBy("node").orderBy("at")
    running_window = title_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = title_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    hash_cols = {
        "before": bit_xor("from_start")
        .over(running_window)
        .bitwiseXOR(col("from_start")),
        "rest": bit_xor("from_end")
        .over(full_window)
        .bitwiseXOR(bit_xor("from_end").over(running_window)),
    }
    insertion_suffix = col("rest").bitwiseXOR(col("from_end"))
    substitution_suffix = when(col("at") < col("length"), col("rest"))
    suffix = explode(array(insertion_suffix, substitution_suffix)).alias("after")
    return (
        char_hashes.withColumns(hash_cols)
        .select("node", "year", "before", suffix)
        .dropna(subset="after")
    )


def _neighbour(offset: int) -> Column:
    """Return the node at ``offset`` in the same block, ordered by year, if within one year."""
    by_year = Window.partitionBy(*_BLOCKING_KEY).orderBy("year", "node")
    within_one_year = F.abs(lead("year", offset).over(by_year) - col("year")) <= 1
    return when(within_one_year, lead("node", offset).over(by_year))


def _find_similar_nodes(nodes: DataFrame) -> DataFrame:
    """Return pairs of similar nodes with ``node < other``, plus a self-pair for every node.

    Patterns unique to one title are numerous, so they are filtered out before the join.
    """
    patterns = _patterns(nodes).withColumn(
        "neighbour", coalesce(_neighbour(-1), _neighbour(1))
    )
    shared = snapshot(patterns.dropna(subset="neighbour").drop("neighbour")).rows
    candidate_years = explode(sequence(col("year") - 1, col("year") + 1))
    candidates = shared.withColumnRenamed("node", "other").withColumn(
        "year", candidate_years
    )
    pairs = shared.join(candidates.hint("merge"), [*_BLOCKING_KEY, "year"]).select(
        "node", "other"
    )
    distinct_pairs = pairs.where(col("node") < col("other")).distinct()
    return distinct_pairs.union(nodes.select("node", col("node").alias("other")))


def find_similar_pairs(staged: DataFrame) -> DataFrame:
    """Return each similar pair once, smaller key first, with title edit distance as ``edits``."""
    films = _films_with_normalised_titles(staged)
    nodes = _assign_node_ids(films)
    members = lookup(films, nodes, _SPELLING_KEY).select(
        "node", struct(*FILM_KEY, "folded")
    )
    pairs = (
        _find_similar_nodes(nodes.rows)
        .join(members.toDF("node", "one"), "node")
        .join(members.toDF("other", "two"), "other")
    )
    left, right = col("one"), col("two")
    film_a = least(left, right)
    film_b = greatest(left, right)
    return pairs.where((col("node") != col("other")) | (left < right)).select(
        film_a["title"].alias("title_a"),
        film_a["release_year"].alias("year_a"),
        film_b["title"].alias("title_b"),
        film_b["release_year"].alias("year_b"),
        (left["folded"] != right["folded"]).cast("int").alias("edits"),
    )


def cluster_similar_films(staged: DataFrame) -> DataFrame:
    """Map each film to the film with the most staged rows in its connected component.

    Within a block, each node is linked only to the next one. This produces the same components
    without enumerating every similar pair.
    """
    films = _films_with_normalised_titles(staged)
    nodes = _assign_node_ids(films)
    edges = _patterns(nodes.rows).select("node", _neighbour(1)).toDF("a", "b").dropna()
    components = connected_components(edges)

    cluster = coalesce("component", "node").alias("cluster")
    with_components = lookup(
        lookup(films, nodes, _SPELLING_KEY), components, ["node"], "left"
    )
    members = snapshot(with_components.select(*FILM_KEY, "staged_rows", cluster))
    canonical = F.min(struct(-col("staged_rows"), *FILM_KEY))
    clusters = members.rows.groupBy("cluster").agg(
        canonical["title"].alias("canonical_title"),
        canonical["release_year"].alias("canonical_year"),
        count("*").alias("cluster_size"),
    )
    return lookup(members.rows, members.bounding(clusters), ["cluster"]).drop("cluster")
