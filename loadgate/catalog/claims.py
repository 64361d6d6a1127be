"""Reconcile film data across feeds: version history, majority voting and trust scoring."""

import json
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    collect_list,
    concat_ws,
    count,
    element_at,
    from_json,
    inline,
    isnan,
    lit,
    mode,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from loadgate.datasets.movies import (
    CAPTURE_ORDER,
    FILM_KEY,
    validate_deliveries,
    latest_record,
)
from loadgate.functions.text import or_null
from loadgate.operators.ordered import (
    next_non_null,
    group_total,
    with_window_aggregates,
    previous_non_null,
    sum_before,
)
from loadgate.sources.scratch import snapshot
from loadgate.sources.warehouse import Warehouse

TRACKED_COLUMNS = ["rating", "revenue_millions", "metascore"]
FEED_FILM_KEY = ["feed", *FILM_KEY]


def build_version_history(deliveries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the tracked columns for each feed and film.

    The first pass finds the records that start a new version. The second runs on only those
    records and derives each version's end time and record count from the next version.
    """
    timestamped = deliveries.where(F.col("captured_at").isNotNull())
    valid = validate_deliveries(timestamped).clean("feed", *CAPTURE_ORDER)
    records = valid.select(*FEED_FILM_KEY, *CAPTURE_ORDER, *TRACKED_COLUMNS)
    state, one = struct(*TRACKED_COLUMNS), lit(1)
    version_starts = with_window_aggregates(
        records.distinct(),
        FEED_FILM_KEY,
        CAPTURE_ORDER,
        earlier_state=previous_non_null(state),
        position=sum_before(one),
        end=group_total(one),
    ).where(~state.eqNullSafe(F.col("earlier_state")))

    next_version = next_non_null(struct("captured_at", "position"))
    versions = with_window_aggregates(
        version_starts.drop("earlier_state", "record_id"),
        FEED_FILM_KEY,
        ["position"],
        older=sum_before(one),
        next=next_version,
    )
    return versions.select(
        *FEED_FILM_KEY,
        (F.col("older") + 1).cast("int").alias("version_no"),
        *TRACKED_COLUMNS,
        F.col("captured_at").alias("valid_from"),
        F.col("next.captured_at").alias("valid_to"),
        (coalesce("next.position", "end") - F.col("position")).alias("records"),
    )


def write_history(
    deliveries: DataFrame, warehouse: Warehouse, table: str = "movie_history"
) -> DataFrame:
    """Rebuild the history from all deliveries so late-arriving records are ordered correctly."""
    with warehouse.change() as txn:
        return txn.replace(table, build_version_history(deliveries)).rows


def _latest_values_per_feed(valid: DataFrame, *columns: str) -> DataFrame:
    latest = valid.groupBy(*FEED_FILM_KEY).agg(latest_record(*columns).alias("say"))
    return latest.select(*FEED_FILM_KEY, "say.*")


def resolve_attributes_by_majority(deliveries: DataFrame) -> DataFrame:
    """Resolve each film's static attributes by majority vote, and list those that conflict.

    Each feed votes once with its latest record, so group size is bounded by the number of feeds.
    Empty strings are ignored, and ties resolve to the smallest value.
    """
    attributes = {
        "genre": or_null(F.col("genre")),
        "director": or_null(F.col("director")),
        "runtime_minutes": F.col("runtime_minutes"),
        "metascore": F.col("metascore"),
    }
    conflicts = (
        when(F.min(col) != F.max(col), name) for name, col in attributes.items()
    )
    latest = _latest_values_per_feed(
        validate_deliveries(deliveries).clean("feed", *CAPTURE_ORDER), *attributes
    )
    return latest.groupBy(*FILM_KEY).agg(
        count("*").alias("feed_count"),
        *(
            mode(col, deterministic=True).alias(name)
            for name, col in attributes.items()
        ),
        concat_ws("|", *conflicts).alias("conflicts"),
    )


def compute_trust_scores(
    deliveries: DataFrame, iterations: int = 10, epsilon: float = 0.01
) -> DataFrame:
    """Iteratively weight each feed by how closely its ratings match the weighted consensus.

    Only films rated by multiple feeds are used. Each weight is ``1 / (squared_error + epsilon)``.
    A film's ratings (at most one per feed) are materialised in a single row, so each iteration
    needs only a scan and an aggregation by feed.
    """
    rated = (
        validate_deliveries(deliveries)
        .clean("feed", *CAPTURE_ORDER)
        .where(~isnan("rating"))
    )
    by_film = _latest_values_per_feed(rated, "rating").groupBy(*FILM_KEY)
    film_ratings = by_film.agg(collect_list(struct("feed", "rating")).alias("says"))
    films = snapshot(film_ratings.where(size("says") > 1).select("says")).rows

    def sum_array(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, value: acc + value)

    def score_feeds(get_weight: Callable[[Column], Column]) -> DataFrame:
        weights = F.col("weights")
        consensus = sum_array(
            zip_with(weights, "says.rating", lambda w, r: w * r)
        ) / sum_array(weights)
        squared_error = avg((F.col("rating") - F.col("consensus")) ** 2)
        return (
            films.withColumn("weights", transform("says.feed", get_weight))
            .withColumn("consensus", consensus)
            .select("consensus", inline("says"))
            .groupBy("feed")
            .agg(count("*").alias("claims"), squared_error.alias("squared_error"))
            .withColumn("weight", 1 / (F.col("squared_error") + epsilon))
        )

    scores = score_feeds(lambda _: lit(1.0))
    for _ in range(iterations - 1):
        feed_weights = scores.select("feed", "weight").toArrow().to_pydict()
        weights = from_json(
            lit(json.dumps(dict(zip(*feed_weights.values())))), "map<string,double>"
        )
        scores = score_feeds(partial(element_at, weights))
    return scores
