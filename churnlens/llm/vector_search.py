"""Exact search for the vectors with the largest inner products, through distances to pivots.

1. One more component brings all vectors to the same length. The larger a query's inner product with a
   vector, the nearer it then is to it, so the search can use the triangle inequality.
2. The index keys each vector by its nearest pivot and the distance to it. The vectors of a pivot, dealt
   to shards of bounded size, are sorted by distance and cut into annuli.
3. A query first searches one shard at its nearest pivot, which shows how near its results must be.
   Annuli whose distance to the pivot differs more than that from the query's own hold no result, and
   shards of such annuli alone are not visited. Within a shard, the nearest annuli are searched first.

Of equal vectors, only those with the smallest ids can be results, so a vector that fills a third of
the table takes a few rows of the index.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.operators.joins import stored

PIVOTS = 16
# Numbers in a shard, and vectors in an annulus.
SHARD_NUMBERS = 1 << 21
ANNULUS = 512
# Queries that are compared with an annulus at once.
QUERIES = 2048
# Part of the vectors' length by which rounding can change a distance.
ROUNDING = 1e-6

Batches = Iterator[pd.DataFrame]


def quantized(vectors: DataFrame, vector: str = "embedding", scale: int = 256) -> DataFrame:
    """``vectors`` with ``floor(scale * x)`` for each component; null if a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.withColumn(vector, F.when(finite, F.transform(vector, lambda x: F.floor(x * scale).cast("double"))))


def _usable(vectors: DataFrame, vector_id: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` as doubles, one row per id, without vectors that can't be compared."""
    numbers = F.col(vector).cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (vectors.select(F.col(vector_id).cast("long").alias("id"), numbers.alias("vector"))
            .where(F.col("id").isNotNull() & F.coalesce(finite, F.lit(False))).groupBy("id").agg(F.min("vector").alias("vector")))


class Geometry:
    """Distances between vectors of the same ``length`` (squared), queries and pivots."""

    def __init__(self, size: int, length: float, pivots: list[list[float]]):
        self.size, self.length = size, length
        self.pivots = self.matrix(pivots)
        self.lift = self._lift(self.pivots)

    def matrix(self, vectors) -> np.ndarray:
        """One row per vector; missing components are zero."""
        rows = np.zeros((len(vectors), self.size))
        for row, v in zip(rows, vectors):
            row[:len(v)] = v
        return rows

    def _lift(self, rows: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.length - (rows ** 2).sum(axis=1), 0))

    def of_vectors(self, rows: np.ndarray) -> np.ndarray:
        products = rows @ self.pivots.T + self._lift(rows)[:, None] * self.lift
        return np.sqrt(np.maximum(2 * self.length - 2 * products, 0))

    def of_queries(self, rows: np.ndarray) -> np.ndarray:
        return self.reach(rows, rows @ self.pivots.T)

    def reach(self, rows: np.ndarray, products: np.ndarray) -> np.ndarray:
        """Distance of queries from what has these inner products with them."""
        square = (rows ** 2).sum(axis=1).reshape(-1, *[1] * (products.ndim - 1))
        return np.sqrt(np.maximum(square + self.length - 2 * products, 0))

    def slack(self, rows: np.ndarray) -> np.ndarray:
        return ROUNDING * (np.sqrt((rows ** 2).sum(axis=1)) + np.sqrt(self.length))


def _keyed(geometry: Geometry) -> Callable[[Batches], Batches]:
    def key(batches: Batches) -> Batches:
        for batch in batches:
            away = geometry.of_vectors(geometry.matrix(batch.vector))
            yield batch.assign(pivot=away.argmin(axis=1), distance=away.min(axis=1))

    return key


def _routed(geometry: Geometry, shards: pd.DataFrame, first: bool) -> Callable[[Batches], Batches]:
    """Queries, once for each shard to visit: the first one, or all others that can hold results."""
    pivot, inner, outer, parts = (shards[c].to_numpy() for c in ("pivot", "inner", "outer", "parts"))

    def route(batches: Batches) -> Batches:
        for batch in batches:
            rows = geometry.matrix(batch.vector)
            away = geometry.of_queries(rows)[:, pivot]
            gap = np.maximum(np.maximum(inner - away, away - outer), 0)
            home = np.lexsort((away, gap))[:, 0]
            part = batch.id.to_numpy() % parts[home]
            if first:
                yield batch.assign(pivot=pivot[home], part=part, distance=away[np.arange(len(batch)), home], least=-np.inf)
                continue
            near = gap <= (geometry.reach(rows, batch.least.to_numpy()) + geometry.slack(rows))[:, None]
            for k, p in ((k, p) for k in range(len(pivot)) for p in range(parts[k])):
                visits = near[:, k] & ~((home == k) & (part == p))
                yield batch[visits].assign(pivot=pivot[k], part=p, distance=away[visits, k])

    return route


def _visited(geometry: Geometry, annuli: list[tuple], batch: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best ``k`` vectors of a shard for each query, as far as they reach ``least``."""
    rows, own, away = geometry.matrix(batch.vector), batch.id.to_numpy(), batch.distance.to_numpy()
    least, slack = batch.least.to_numpy().copy(), geometry.slack(rows)
    score, who = np.full((len(rows), k), -np.inf), np.full((len(rows), k), np.iinfo(np.int64).max)
    for inner, outer, ids, vectors in sorted(annuli, key=lambda a: max(a[0] - away.mean(), away.mean() - a[1])):
        gap = np.maximum(inner - away, away - outer)
        near = np.flatnonzero(gap <= geometry.reach(rows, least) + slack)
        products = rows[near] @ vectors.T
        products[own[near][:, None] == ids] = -np.inf
        better = (products >= np.maximum(least[near], np.finfo(float).min)[:, None]).any(axis=1)
        near, products = near[better], products[better]
        top = np.argsort(-products, axis=1, kind="stable")[:, :k]
        products = np.concatenate([score[near], np.take_along_axis(products, top, 1)], axis=1)
        found = np.concatenate([who[near], ids[top]], axis=1)
        best = np.lexsort((found, -products))[:, :k]
        score[near], who[near] = np.take_along_axis(products, best, 1), np.take_along_axis(found, best, 1)
        least[near] = np.maximum(least[near], score[near, -1])
    found = score > -np.inf
    return pd.DataFrame({"id": own, "vector": batch.vector.to_numpy(), "least": least,
                         "ids": [w[f] for w, f in zip(who, found)], "scores": [s[f] for s, f in zip(score, found)]})


def _search(geometry: Geometry, k: int, again: bool) -> Callable[[Batches], Batches]:
    """Searches shards that arrive whole: first their vectors by distance, then the queries."""
    def search(batches: Batches) -> Batches:
        open_shard, vectors, annuli = None, [], []
        for batch in batches:
            for key, part in batch.groupby(["pivot", "part", "is_query"], sort=True):
                if key[:2] != open_shard:
                    open_shard, vectors, annuli = key[:2], [], []
                if not key[2]:
                    vectors.append(part[["id", "vector", "distance"]])
                    continue
                if vectors:
                    whole = pd.concat(vectors)
                    for at in range(0, len(whole), ANNULUS):
                        ring = whole.iloc[at:at + ANNULUS]
                        inner, outer, ring = ring.distance.min(), ring.distance.max(), ring.sort_values("id")
                        annuli.append((inner, outer, ring.id.to_numpy(), geometry.matrix(ring.vector)))
                    vectors = []
                for at in range(0, len(part), QUERIES):
                    found = _visited(geometry, annuli, part.iloc[at:at + QUERIES], k)
                    yield found if again else found.drop(columns=["vector", "least"])

    return search


def largest_products(vectors: DataFrame, queries: DataFrame, k: int, vector_id: str = "vec_id",
                     vector: str = "embedding") -> DataFrame:
    """For each query its ``k`` vectors with the largest inner product: ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``; all, if there are fewer.

    * Ties go to the smaller id. A vector with the query's own id is no result.
    * Vectors that are null, or hold a null or non-finite component, take no part. Missing components at
      the end of shorter vectors count as zero.
    * Rows that repeat an id count once, with the smallest vector. Rows without an id are left out.
    * Inner products are sums of doubles, so those of whole numbers are exact.
    """
    spark = vectors.sparkSession
    usable, asked = _usable(vectors, vector_id, vector), _usable(queries, vector_id, vector)
    # The query itself may be among the equal vectors, hence one more than k.
    rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    usable = stored(usable.withColumn("rank", rank).where(F.col("rank") <= k + 1).select("id", "vector"))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    size, length = usable.agg(F.greatest(F.coalesce(F.max(F.size("vector")), F.lit(1)), F.lit(1)),
                              F.coalesce(F.max(square), F.lit(0.0))).first()
    size = max(size, asked.agg(F.coalesce(F.max(F.size("vector")), F.lit(1))).first()[0])
    pivots = [r.vector for r in usable.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()]
    geometry = Geometry(size, length, pivots)

    index = stored(usable.mapInPandas(_keyed(geometry), "id long, vector array<double>, pivot long, distance double"))
    # One row per pivot.
    shards = index.groupBy("pivot").agg(F.min("distance").alias("inner"), F.max("distance").alias("outer"),
                                        F.ceil(F.count("*") * size / SHARD_NUMBERS).alias("parts")).orderBy("pivot").toPandas()
    if shards.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    parts = F.element_at(F.create_map(*(F.lit(int(x)) for s in shards.itertuples() for x in (s.pivot, s.parts))), F.col("pivot"))
    index = index.withColumn("part", F.pmod(F.xxhash64("id"), parts)).withColumn("is_query", F.lit(False)).withColumn("least", F.lit(0.0))

    def visit(routed: DataFrame, again: bool) -> DataFrame:
        both = index.unionByName(routed.withColumn("is_query", F.lit(True)))
        fields = "id long, vector array<double>, least double, ids array<long>, scores array<double>"
        return (both.repartition("pivot", "part").sortWithinPartitions("pivot", "part", "is_query", "distance")
                .mapInPandas(_search(geometry, k, again), fields if again else "id long, ids array<long>, scores array<double>"))

    routes = "id long, vector array<double>, least double, pivot long, part long, distance double"
    asked = asked.withColumn("least", F.lit(0.0))
    home = stored(visit(asked.mapInPandas(_routed(geometry, shards, first=True), routes), again=True))
    others = visit(home.select("id", "vector", "least").mapInPandas(_routed(geometry, shards, first=False), routes), again=False)
    found = (home.select("id", "ids", "scores").unionByName(others)
             .select(F.col("id").alias("query_id"), F.inline(F.arrays_zip(F.col("ids").alias("vec_id"), F.col("scores").alias("score")))))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
