"""Approximate nearest neighbours by counting collisions of projections.

Vectors are dealt into shards. In each shard, every random direction has an
array of all projected values in order. Around a query's own value lies a
window, which is as wide as the distance searched up to. A vector in the windows
of most directions is probably that near, so its inner product is computed. The
same arrays serve all distances (virtual rehashing): windows widen until the
k-th best vector found is no farther than they reach.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimflow.llm.storage import stored

SHARD_ROWS = 16_384      # vectors in one index; their places fit 16 bits
QUERY_ROWS = 16_384      # queries that meet an index at a time
TOGETHER = 32            # queries whose collisions are counted at once
DIRECTIONS = 128         # at most 255, so that counts fit 8 bits
HALF_WIDTH = 1.5         # of a window, in distances searched up to
MISSED = 0.3             # share of vectors at just that distance that may be missed
GROWTH = 1.1             # of the distance from one count to the next
FAST_GROWTH = 1.5        # while too few vectors are found


class CollisionIndex:
    """Finds nearly all of the vectors with the largest inner products.

    One more coordinate gives all vectors the same length, and so the nearest
    by distance are those with the largest inner product.
    """

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, k: int, directions: int = DIRECTIONS, seed: int = 11):
        self.vectors, self.ids, self.k = vectors, ids, k
        squares = (vectors ** 2).sum(axis=1)
        self.length = np.sqrt(squares.max(initial=0.0))
        self.points = np.column_stack([vectors, np.sqrt(np.maximum(self.length ** 2 - squares, 0))])
        rng, width = np.random.default_rng(seed), self.points.shape[1]
        turns = [np.linalg.qr(rng.standard_normal((width, width)))[0] for _ in range(-(-directions // width))]
        self.axes = np.hstack(turns)[:, :directions] * np.sqrt(width)
        projected = (self.points @ self.axes).T
        order = projected.argsort(axis=1)
        self.sorted = np.take_along_axis(projected, order, axis=1)
        self.places = np.empty(order.shape, np.uint16)
        np.put_along_axis(self.places, order, np.arange(len(vectors), dtype=np.uint16)[None], axis=1)
        # A vector at the distance searched up to collides this often.
        likely = 2 * NormalDist().cdf(HALF_WIDTH) - 1
        spread = np.sqrt(directions * likely * (1 - likely))
        self.enough = int(directions * likely + NormalDist().inv_cdf(MISSED) * spread)
        # The second nearest of 2n/k vectors is about as far away as the k-th nearest of all n.
        self.probes = self.points[rng.permutation(len(vectors))[:2 * len(vectors) // k + 2]]

    def _collisions(self, projected: np.ndarray, reach: np.ndarray) -> np.ndarray:
        counts = np.zeros((len(projected), len(self.vectors)), np.uint8)
        after, hit = np.empty(counts.shape, np.uint16), np.empty(counts.shape, bool)
        for values, places, own in zip(self.sorted, self.places, projected.T):
            first = np.searchsorted(values, own - HALF_WIDTH * reach)
            inside = np.searchsorted(values, own + HALF_WIDTH * reach, side="right") - first
            # Places before the window wrap around to large numbers.
            np.subtract(places, first.astype(np.uint16)[:, None], out=after)
            np.less(after, inside.astype(np.uint16)[:, None], out=hit)
            np.add(counts, hit.view(np.uint8), out=counts)
        return counts

    def search(self, queries: np.ndarray, skip: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Rows and scores of the best ``k`` found for every query, ties to the
        smaller id; the row in ``skip`` (-1: none) takes no part."""
        scale = self.length / np.linalg.norm(queries, axis=1)
        points = np.column_stack([queries * scale[:, None], np.zeros(len(queries))])
        projected = points @ self.axes
        apart = 2 * self.length ** 2 - 2 * points @ self.probes.T
        second = np.partition(np.maximum(apart, 0), min(1, apart.shape[1] - 1), axis=1)[:, min(1, apart.shape[1] - 1)]
        reach = np.sqrt(second) + 1e-3 * self.length
        wanted = min(self.k, len(self.vectors))
        found = [(np.empty(0, int), np.empty(0)) for _ in queries]
        open_ = np.arange(len(queries))
        while len(open_):
            near = self._collisions(projected[open_], reach[open_]) >= self.enough
            still = []
            for q, hits in zip(open_, near):
                rows = np.flatnonzero(hits)
                rows = rows[rows != skip[q]]
                scores = (self.vectors[rows] * queries[q]).sum(axis=1)
                best = np.lexsort((self.ids[rows], -scores))[:self.k]
                found[q] = rows[best], scores[best]
                if reach[q] > 2 * self.length or len(rows) == len(self.vectors):
                    continue
                if len(best) < wanted:
                    reach[q] *= FAST_GROWTH
                    still.append(q)
                    continue
                farthest = np.sqrt(max(2 * self.length ** 2 - 2 * scale[q] * scores[best[-1]], 0.0))
                if farthest > reach[q]:
                    reach[q] = min(farthest, reach[q] * GROWTH)
                    still.append(q)
            open_ = np.array(still, int)
        return found


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    lengths = vectors.str.len().to_numpy(int)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = np.concatenate(vectors.to_list()) if len(vectors) else []
    return out


def _search(k: int, wanted: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
    if not len(wanted) or not len(data):
        return pd.DataFrame({c: pd.Series(dtype="float64") for c in ("query_row", "query_id", "row", "vec_id", "score")})
    width = int(max(data["vector"].str.len().max(), wanted["query"].str.len().max()))
    rows, ids = data["row"].to_numpy(), data["vec_id"].fillna(np.iinfo(np.int64).max).to_numpy(np.int64)
    index = CollisionIndex(_matrix(data["vector"], width), ids, k)
    own = pd.Series(np.arange(len(rows)), rows).reindex(wanted["query_row"]).fillna(-1).to_numpy(int)
    queries = _matrix(wanted["query"], width)
    found = [pair for i in range(0, len(queries), TOGETHER)
             for pair in index.search(queries[i:i + TOGETHER], own[i:i + TOGETHER])]
    count, best = [len(b) for b, _ in found], np.concatenate([b for b, _ in found])
    return pd.DataFrame({
        "query_row": np.repeat(wanted["query_row"].to_numpy(), count), "query_id": np.repeat(wanted["query_id"].astype("Int64").array, count),
        "row": rows[best], "vec_id": data["vec_id"].astype("Int64").array[best], "score": np.concatenate([s for _, s in found])})


def near_vectors(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """Nearly all of the ``k`` vectors with the largest inner product, for every query.

    ``vectors`` has ``vec_id`` and ``embedding``, an array of numbers. Vectors
    that are null, empty or zero, or hold a null, NaN or infinite component, take
    no part. ``is_query`` marks the rows to search for; each is compared with
    every row but itself, also where ids repeat. Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and the exact ``score``; ties go to the smaller
    ``vec_id``, null last. With ``k`` other rows or fewer, all are returned.

    Every query meets every shard, in blocks, so the work grows with the number
    of queries times that of vectors.
    """
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = stored(
        vectors.where(F.coalesce(usable & F.exists("embedding", lambda x: x != 0), F.lit(False)))
        .select("vec_id", F.col("embedding").cast("array<double>").alias("vector"),
                F.coalesce(is_query, F.lit(False)).alias("is_query"), F.monotonically_increasing_id().alias("row")),
        "vectors")
    total, queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    shards, blocks = -(-total // SHARD_ROWS) or 1, -(-queries // QUERY_ROWS) or 1

    def dealt(parts: int) -> Column:
        return F.pmod(F.xxhash64("row"), F.lit(parts)).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    here = rows.select("row", "vec_id", "vector", dealt(shards).alias("shard"), every(blocks).alias("block"))
    asked = rows.where("is_query").select(
        F.col("row").alias("query_row"), F.col("vec_id").alias("query_id"), F.col("vector").alias("query"),
        every(shards).alias("shard"), dealt(blocks).alias("block"))
    found = asked.groupBy("shard", "block").cogroup(here.groupBy("shard", "block")).applyInPandas(
        lambda wanted, data: _search(k, wanted, data),
        "query_row long, query_id long, row long, vec_id long, score double")
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), F.col("vec_id").asc_nulls_last(), "row")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def near_embeddings(embeddings: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """Near neighbours of the embeddings whose id is divisible by ``every``."""
    return near_vectors(embeddings, F.col("vec_id") % every == 0, k)
