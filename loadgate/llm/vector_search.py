"""Exact top-k maximum inner product search using a pivot-based distance index.

An extra coordinate maps all vectors onto a unit sphere, where a higher inner product means a
shorter distance. Each vector is keyed by its nearest pivot and its distance to it; sorted by that
key, the vectors form annuli around the pivots (Jagadish et al., "iDistance", 2005). By the triangle
inequality, the difference between a query's and a vector's pivot distances is a lower bound on the
distance between them. A search therefore expands outwards from the query's pivot distance and stops
once that bound exceeds the distance to its k-th nearest neighbour.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from math import isqrt, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from loadgate.functions.numbers import ceil_div
from loadgate.functions.text import column
from loadgate.llm.arrays import runs
from loadgate.llm.columns import with_struct_fields
from loadgate.llm.tasks import map_batches, shuffle_partitions, sliced_udf
from loadgate.operators.joins import lookup
from loadgate.operators.ranking import top_n_per_group
from loadgate.sources.scratch import SizedDataFrame, snapshot

_INT64_MIN = int(np.iinfo(np.int64).min)
# Inner products of vectors below this squared norm fit in int64, with a margin for rounding.
_MAX_SQUARED_NORM = 9.2e18
# Exceeds the rounding error of any distance on the unit sphere, so ties are never pruned.
_BOUND_TOLERANCE = 1e-6
_RING_ROWS = 512
_QUERY_BATCH_SIZE = 2048
_KMEANS_ITERATIONS = 5


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(squared.clip(min=0))


@dataclass(frozen=True)
class _PivotSpace:
    """The transformed space in which distances are computed, and its pivots."""

    dimensions: int
    max_norm: float
    pivots: np.ndarray

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        """Convert integer vectors to a matrix, truncating or zero-padding to ``dimensions``."""
        padded = pc.list_slice(vectors, 0, self.dimensions, return_fixed_size_list=True)
        return (
            pc.list_flatten(padded).fill_null(0).to_numpy().reshape(-1, self.dimensions)
        )

    def points(self, vectors: pa.Array) -> np.ndarray:
        scaled = self.matrix(vectors) / self.max_norm
        return np.column_stack(
            [scaled, np.sqrt((1 - (scaled**2).sum(axis=1)).clip(min=0))]
        )

    def query_points(self, queries: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [queries / self._norms(queries)[:, None], np.zeros(len(queries))]
        )

    def radii(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return each query's search radius, covering all vectors with at least the given score."""
        cosines = scores / (self.max_norm * self._norms(queries))
        return np.sqrt((2 - 2 * cosines).clip(min=0)) + _BOUND_TOLERANCE

    def products(self, queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Compute exact inner products, preferring float64, which is faster and exact to 2**53."""
        if self.max_norm * self._norms(queries).max() >= 2.0**52:
            return queries @ vectors.T
        return (queries.astype(np.float64) @ vectors.T.astype(np.float64)).astype(
            np.int64
        )

    @staticmethod
    def _norms(queries: np.ndarray) -> np.ndarray:
        return np.linalg.norm(queries, axis=1).clip(min=1)

    def keys(self, points: np.ndarray, excluded: Sequence[int] = ()) -> pa.StructArray:
        """Return each point's nearest pivot not in ``excluded``, and the distance to it."""
        distances = _distances(points, self.pivots)
        distances[:, list(excluded)] = np.inf
        nearest = [distances.argmin(axis=1), distances.min(axis=1)]
        return pa.StructArray.from_arrays(nearest, ["pivot", "distance"])

    def pivots_in_reach(self, batch: pa.RecordBatch) -> Iterator[dict]:
        """Pair each query with every pivot whose vectors could meet its minimum score, ``floor``.

        A vector's distance to the query is at least half the difference between the query's
        distance to that vector's pivot and to its own nearest pivot.
        """
        queries = self.matrix(batch["vector"])
        distances = _distances(self.query_points(queries), self.pivots)
        radii = self.radii(queries, batch["floor"].to_numpy())
        max_distance = distances.min(axis=1) + 2 * radii
        for pivot, distance in enumerate(distances.T):
            rows = np.flatnonzero(distance <= max_distance)
            yield {
                **dict(zip(batch.column_names, batch.take(rows).columns)),
                "pivot": np.full(len(rows), pivot),
                "distance": distance[rows],
                "radius": radii[rows],
            }


@dataclass(frozen=True)
class PivotIndex:
    """Materialized ``entries`` tagged by annulus, with each annulus's pivot and radii."""

    sphere: _PivotSpace
    entries: DataFrame
    annuli: SizedDataFrame

    def empty_pivots(self) -> list[int]:
        """Return the pivots with no assigned vectors, and therefore no annulus."""
        non_empty = {
            pivot for (pivot,) in self.annuli.rows.select("pivot").distinct().collect()
        }
        return [
            pivot for pivot in range(len(self.sphere.pivots)) if pivot not in non_empty
        ]


def quantize(vector: Column, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``, or null if non-finite or too large for int64."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantize_component)


def _squared_norm(vector_column: str) -> Column:
    return aggregate(vector_column, lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def _select_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    return rows.select(
        column(id_column).cast("long").alias("id"),
        column(vector_column).cast("array<long>").alias("vector"),
    ).where(col("id").isNotNull() & (_squared_norm("vector") < _MAX_SQUARED_NORM))


def _kmeans(points: np.ndarray, count: int) -> np.ndarray:
    centroids = (
        np.unique(points[:count], axis=0)
        if len(points)
        else np.zeros((1, points.shape[1]))
    )
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _distances(points, centroids).argmin(axis=1)
        for cluster in np.unique(assignments):
            centroids[cluster] = points[assignments == cluster].mean(axis=0)
    return centroids


def build_index(
    vectors: DataFrame,
    *,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    max_pivots: int = 512,
    sample_rows: int = 8192,
    annulus_rows: int = 1 << 15,
) -> PivotIndex:
    """Build an index over integer vectors; use ``quantize`` to convert floating-point ones.

    Up to ``max_pivots`` pivots are fitted by k-means on at most ``sample_rows`` vectors. They
    affect search performance but not results. An annulus holds at most ``annulus_rows`` vectors,
    even if a vector has more duplicates than that.

    Rows are dropped if their id, vector or any component is null, or if the vector's norm is too
    large for scores to fit in int64. Shorter and empty vectors are zero-padded.
    """
    spark = vectors.sparkSession
    valid = snapshot(_select_valid_vectors(vectors, id_column, vector_column))
    dimensions, max_sq_norm = valid.rows.agg(
        F.max(size("vector")), F.max(_squared_norm("vector"))
    ).first()
    sphere = _PivotSpace(dimensions or 1, sqrt(max_sq_norm or 1), np.empty(0))

    bucket = pmod(xxhash64("id"), lit(max(valid.count, 1)))
    sample = (
        valid.rows.where(bucket < sample_rows)
        .orderBy(bucket, "id")
        .limit(sample_rows)
        .toArrow()
    )
    num_pivots = min(max_pivots, isqrt(valid.count // 64) + 1)
    sphere = replace(
        sphere, pivots=_kmeans(sphere.points(sample["vector"]), num_pivots)
    )

    key_udf = sliced_udf(
        spark, lambda v: sphere.keys(sphere.points(v)), "pivot long, distance double"
    )
    sort_columns = ["pivot", "distance", "id"]
    keyed = with_struct_fields(valid.rows, key_udf("vector"))
    ordered = keyed.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    chunk_id = expr(f"monotonically_increasing_id() div {annulus_rows}")
    entries = snapshot(
        ordered.withColumn("annulus", chunk_id * num_pivots + col("pivot"))
    ).rows
    radii = F.min("distance").alias("inside"), F.max("distance").alias("outside")
    return PivotIndex(
        sphere, entries, snapshot(entries.groupBy("pivot", "annulus").agg(*radii))
    )


class _TopKAccumulator:
    """Track each query's running top ``k`` vectors and the minimum score for new candidates."""

    def __init__(self, min_scores: np.ndarray, k: int) -> None:
        self.floors = np.maximum(min_scores, _INT64_MIN + 1)
        self.scores = np.full((len(min_scores), k), _INT64_MIN)
        self.ids = np.zeros_like(self.scores)

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        k = self.scores.shape[1]
        rows, columns = np.nonzero(scores >= self.floors[query_indices, None])
        all_queries = np.concatenate([np.repeat(query_indices, k), query_indices[rows]])
        all_scores = np.concatenate(
            [self.scores[query_indices].ravel(), scores[rows, columns]]
        )
        all_ids = np.concatenate([self.ids[query_indices].ravel(), ids[columns]])
        order = np.lexsort((all_ids, ~all_scores, all_queries))
        best = order[
            np.searchsorted(all_queries[order], query_indices)[:, None] + np.arange(k)
        ]
        self.scores[query_indices], self.ids[query_indices] = (
            all_scores[best],
            all_ids[best],
        )
        self.floors = np.maximum(self.floors, self.scores[:, -1])


def _search_annulus(
    sphere: _PivotSpace, entries: pa.Table, visits: pa.RecordBatch, k: int
) -> dict:
    """Scan the annulus's rings for each query, nearest first, pruning those outside its radius."""
    ids = entries["id"].to_numpy()
    distances = entries["distance"].to_numpy()
    vectors = sphere.matrix(entries["vector"])
    queries = sphere.matrix(visits["vector"])
    starts = np.arange(0, len(ids), _RING_ROWS)
    query_distances = visits["distance"].to_numpy()[:, None]
    lower_bounds = np.maximum(
        distances[starts] - query_distances,
        query_distances - np.maximum.reduceat(distances, starts),
    )

    accumulator = _TopKAccumulator(visits["floor"].to_numpy(), k)
    query_ids = visits["id"].to_numpy()
    for rings, bounds in zip(
        np.argsort(lower_bounds, axis=1).T, np.sort(lower_bounds, axis=1).T
    ):
        is_active = bounds <= sphere.radii(queries, accumulator.floors)
        if not is_active.any():
            break
        for ring in np.unique(rings[is_active]):
            rows = np.flatnonzero(is_active & (rings == ring))
            ring_slice = slice(starts[ring], starts[ring] + _RING_ROWS)
            scores = sphere.products(queries[rows], vectors[ring_slice])
            scores[query_ids[rows, None] == ids[ring_slice]] = _INT64_MIN
            accumulator.offer(rows, ids[ring_slice], scores)

    rows, ranks = np.nonzero(accumulator.scores > _INT64_MIN)
    return {
        "query": visits["query"].to_numpy()[rows],
        "query_id": query_ids[rows],
        "vec_id": accumulator.ids[rows, ranks],
        "score": accumulator.scores[rows, ranks],
    }


def _scan(
    batches: Iterator[pa.RecordBatch], sphere: _PivotSpace, k: int
) -> Iterator[pa.RecordBatch]:
    """Buffer one annulus at a time and search it for the queries sorted after its vectors."""
    current_key, entries = None, []
    for batch in batches:
        annuli = batch["annulus"].to_numpy()
        blocks = batch["block"].to_numpy()
        is_query = batch["query"].is_valid().to_numpy(zero_copy_only=False)
        for start, length in zip(*runs(annuli, blocks, is_query)):
            if (annuli[start], blocks[start]) != current_key:
                current_key = (annuli[start], blocks[start])
                entries = []
            rows = batch.slice(start, length)
            if not is_query[start]:
                entries.append(rows)
                continue
            for offset in range(0, length, _QUERY_BATCH_SIZE):
                query_batch = rows.slice(offset, _QUERY_BATCH_SIZE)
                matches = _search_annulus(
                    sphere, pa.Table.from_batches(entries), query_batch, k
                )
                yield pa.record_batch(matches)


def _visit(
    index: PivotIndex, visits: DataFrame, k: int, block_queries: int
) -> DataFrame:
    """Return the top ``k`` vectors scoring at least ``floor`` for each query-annulus pair.

    An annulus is shuffled once per block of queries that probe it, and not at all if none do.
    """
    counts = visits.groupBy("annulus").agg(
        ceil_div(F.count("*"), block_queries).alias("blocks")
    )
    block_counts = snapshot(counts)
    common_columns = ["annulus", "distance", "id", "vector"]
    exploded_blocks = explode(sequence(lit(0), col("blocks") - 1)).alias("block")
    query_block = pmod(xxhash64("query"), "blocks").alias("block")
    return (
        lookup(index.entries, block_counts, ["annulus"])
        .select(*common_columns, exploded_blocks)
        .unionByName(
            lookup(visits, block_counts, ["annulus"]).select(
                *common_columns, query_block, "query", "floor"
            ),
            allowMissingColumns=True,
        )
        .repartition(shuffle_partitions(visits.sparkSession), "annulus", "block")
        .sortWithinPartitions("annulus", "block", col("query").isNotNull(), "distance")
        .mapInArrow(
            partial(_scan, sphere=index.sphere, k=k),
            "query long, query_id long, vec_id long, score long",
        )
    )


def top_k(
    index: PivotIndex,
    queries: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    block_queries: int = 1 << 15,
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Each query first probes the closest annulus of its nearest non-empty pivot. The k-th score found
    there sets its search radius, and it then probes only the annuli within that radius. Queries are
    shuffled in blocks of up to about ``block_queries``; neither queries nor vectors are broadcast.

    Vectors with the query's own id are excluded. Ties go to the smaller id, and a query with fewer
    than ``k`` candidates returns them all. Neither vectors nor queries are deduplicated. Queries
    that ``build_index`` would drop as invalid return no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    sphere = index.sphere
    empty_pivots = index.empty_pivots()
    key_udf = sliced_udf(
        queries.sparkSession,
        lambda vectors: sphere.keys(
            sphere.query_points(sphere.matrix(vectors)), empty_pivots
        ),
        "pivot long, distance double",
    )
    keyed = with_struct_fields(
        _select_valid_vectors(queries, id_column, vector_column), key_udf("vector")
    )
    numbered = snapshot(keyed.withColumn("query", monotonically_increasing_id())).rows

    distance = col("distance")
    lower_bound = greatest(
        col("inside") - distance, distance - col("outside"), lit(0.0)
    )
    nearest = F.min(struct(lower_bound, xxhash64("query", "annulus"), "annulus"))[
        "annulus"
    ]
    initial_annuli = (
        lookup(numbered, index.annuli, ["pivot"])
        .groupBy("query")
        .agg(nearest.alias("home"))
    )
    assigned_queries = numbered.join(initial_annuli, "query")
    initial_probes = assigned_queries.withColumns(
        {"annulus": col("home"), "floor": lit(_INT64_MIN)}
    )
    initial_matches = snapshot(_visit(index, initial_probes, k, block_queries)).rows

    min_scores = initial_matches.groupBy("query").agg(
        when(F.count("*") == k, F.min("score")).alias("floor")
    )
    bounded_queries = assigned_queries.join(min_scores, "query", "left").select(
        "query",
        "id",
        "vector",
        "home",
        coalesce("floor", lit(_INT64_MIN)).alias("floor"),
    )
    pivot_probes = map_batches(
        bounded_queries,
        sphere.pivots_in_reach,
        "query long, id long, vector array<long>, home long, floor long, "
        "pivot long, distance double, radius double",
    )
    remaining_probes = lookup(pivot_probes, index.annuli, ["pivot"]).where(
        (lower_bound <= col("radius")) & (col("annulus") != col("home"))
    )
    candidates = initial_matches.union(
        _visit(index, remaining_probes, k, block_queries)
    )
    ranked = top_n_per_group(
        candidates, ["query"], [desc("score"), col("vec_id")], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")
