"""Exact top-k search by inner product with M-trees.

Vectors are dealt into shards of bounded size. Each shard is a tree of pages:
a page has a routing vector, the radius that covers all vectors below it and
its distance to the page above. Queries visit the most promising page first and
stop when no page left can hold a better vector. By the triangle inequality, the
stored distances rule out pages and vectors before anything is computed for them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimflow.llm.storage import stored

SHARD_ROWS = 16_384     # vectors in one tree
QUERY_ROWS = 16_384     # queries that meet a tree at a time
TOGETHER = 256          # queries that visit pages together
PAGE_ROWS = 128
FANOUT = 16


@dataclass
class Page:
    """A node of the tree. A leaf has ``rows``, an inner page ``children``;
    ``to_route`` has the distance of each of them to the routing vector."""

    route: np.ndarray
    radius: float
    rows: np.ndarray | None = None
    children: list[Page] = field(default_factory=list)
    to_route: np.ndarray | None = None


class MTree:
    """Finds the vectors with the largest inner products.

    Adding one coordinate gives all vectors the same length; the nearest by
    distance are then those with the largest inner product. Scores are exact
    while they stay below 2**53.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(np.float64)
        squares = (self.vectors ** 2).sum(axis=1)
        self.length = squares.max(initial=0.0)
        self.points = np.column_stack([self.vectors, np.sqrt(self.length - squares)])
        # Bounds are loosened by more than rounding can change them.
        self.slack = 1e-6 * (1 + np.sqrt(self.length))
        self.root = self._page(np.arange(len(vectors)), self.points[0]) if len(vectors) else None

    def _page(self, rows: np.ndarray, route: np.ndarray) -> Page:
        distances = np.linalg.norm(self.points[rows] - route, axis=1)
        page = Page(route, distances.max())
        if len(rows) <= PAGE_ROWS:
            page.rows, page.to_route = rows, distances
            return page
        # Routes spread evenly from near to far; equal vectors are cut by count.
        far = rows[np.argsort(distances, kind="stable")]
        routes = far[np.linspace(0, len(far) - 1, FANOUT).astype(int)]
        nearest = _distances(self.points[rows], self.points[routes]).argmin(axis=1)
        parts = [(rows[nearest == i], self.points[r]) for i, r in enumerate(routes) if (nearest == i).any()]
        if len(parts) == 1:
            parts = [(part, self.points[part[0]]) for part in np.array_split(rows, FANOUT)]
        page.children = [self._page(part, r) for part, r in parts]
        page.to_route = np.array([np.linalg.norm(c.route - route) for c in page.children])
        return page

    def search(self, query: np.ndarray, k: int, ids: np.ndarray, skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """:meth:`search_all` for one query."""
        return self.search_all(query[None], k, ids, np.array([skip]))[0]

    def search_all(self, queries: np.ndarray, k: int, ids: np.ndarray, skip: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Rows and scores of the best ``k`` for each query, ties to the smaller
        of ``ids``; its row in ``skip`` takes no part.

        The page that promises most to any query comes first. It takes along all
        queries whose bounds don't rule it out, and they are compared at once.
        """
        queries = queries.astype(np.float64)
        scores, best = np.full((len(queries), k), -np.inf), np.full((len(queries), k), -1)
        if self.root is not None and k > 0:
            self._visit(queries, ids, skip, scores, best)
        return [(rows[rows >= 0], found[rows >= 0]) for rows, found in zip(best, scores)]

    def _visit(self, queries: np.ndarray, ids: np.ndarray, skip: np.ndarray, scores: np.ndarray, best: np.ndarray) -> None:
        points = np.column_stack([queries, np.zeros(len(queries))])
        base = (queries ** 2).sum(axis=1) + self.length
        slack = self.slack + 1e-6 * np.sqrt(base)
        limit = np.full(len(queries), np.inf)
        queue, number = [(0.0, 0, np.arange(len(queries)), np.linalg.norm(points - self.root.route, axis=1), self.root)], 0
        while queue:
            _, _, asked, distance, page = heapq.heappop(queue)
            able = distance - page.radius <= limit[asked]
            asked, distance = asked[able], distance[able]
            if not len(asked):
                continue
            # By the triangle inequality, nothing on the page is nearer than this.
            least = np.abs(page.to_route - distance[:, None])
            if page.rows is not None:
                rows = page.rows[(least <= limit[asked, None]).any(axis=0)]
                found = queries[asked] @ self.vectors[rows].T
                found[rows == skip[asked, None]] = -np.inf
                better = found.max(axis=1, initial=-np.inf) >= np.maximum(scores[asked, -1], -1e300)
                asked, found = asked[better], found[better]
                every = np.hstack([scores[asked], found])
                row = np.hstack([best[asked], np.where(np.isfinite(found), rows, -1)])
                order = np.lexsort((np.where(row >= 0, ids[row], np.iinfo(np.int64).max), -every), axis=1)[:, :scores.shape[1]]
                scores[asked], best[asked] = np.take_along_axis(every, order, 1), np.take_along_axis(row, order, 1)
                full = asked[np.isfinite(scores[asked, -1])]
                limit[full] = np.sqrt(np.maximum(base[full] - 2 * scores[full, -1], 0.0)) + slack[full]
                continue
            for child, bound in zip(page.children, least.T):
                possible = bound - child.radius <= limit[asked]
                if possible.any():
                    some = asked[possible]
                    away = np.linalg.norm(points[some] - child.route, axis=1)
                    number += 1
                    heapq.heappush(queue, (max((away - child.radius).min(), 0.0), number, some, away, child))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers;
    rows with a null vector are ignored, and shorter vectors are filled up
    with zeros. ``is_query`` marks the rows to search for; each is compared
    with every row but itself, also where ids repeat. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller
    ``vec_id``, null last. With fewer than ``k`` other rows, all are returned.
    """
    rows = stored(
        vectors.where(F.col("vector").isNotNull())
        .select("vec_id", "vector", F.coalesce(is_query, F.lit(False)).alias("is_query"),
                F.monotonically_increasing_id().alias("row")), "vectors")
    total, queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    shards, blocks = -(-total // SHARD_ROWS) or 1, -(-queries // QUERY_ROWS) or 1
    deal = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    here = rows.select("row", "vec_id", "vector", deal(shards).alias("shard"), every(blocks).alias("block"))
    asked = rows.where("is_query").select("row", "vec_id", "vector", every(shards).alias("shard"), deal(blocks).alias("block"))

    def search(_, data: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        width = max((len(v) for part in (data, wanted) for v in part["vector"]), default=0)
        tree = MTree(_matrix(data["vector"], width))
        numbers = data["row"].to_numpy()
        ids = data["vec_id"].fillna(np.iinfo(np.int64).max).to_numpy(np.int64)
        own = dict(zip(numbers.tolist(), range(len(numbers))))
        queries, skip = _matrix(wanted["vector"], width), np.array([own.get(row, -1) for row in wanted["row"]], int)
        found = [pair for i in range(0, len(queries), TOGETHER)
                 for pair in tree.search_all(queries[i:i + TOGETHER], k, ids, skip[i:i + TOGETHER])]
        count, best = [len(rows) for rows, _ in found], np.concatenate([np.empty(0, int), *[rows for rows, _ in found]])
        return pd.DataFrame({
            "query_row": np.repeat(wanted["row"].to_numpy(), count), "query_id": np.repeat(wanted["vec_id"].astype("Int64").array, count),
            "row": numbers[best], "vec_id": data["vec_id"].astype("Int64").array[best],
            "score": np.concatenate([np.empty(0), *[s for _, s in found]]).astype("int64")})

    found = asked.groupBy("shard", "block").cogroup(here.groupBy("shard", "block")).applyInPandas(
        lambda key, wanted, data: search(key, data, wanted),
        "query_row long, query_id long, row long, vec_id long, score long")
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), F.col("vec_id").asc_nulls_last(), "row")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def whole_numbers(embedding: Column, scale: int = 256) -> Column:
    """Components times ``scale``, rounded down; null where one is null, NaN
    or infinite."""
    usable = F.forall(embedding, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))


def nearest_neighbours(embeddings: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """Neighbours of the embeddings whose id is divisible by ``every``."""
    vectors = embeddings.select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    return top_k(vectors, F.col("vec_id") % every == 0, k)
