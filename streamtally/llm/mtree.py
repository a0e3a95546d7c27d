"""Exact top-k search by inner product with M-trees.

Vectors are spread over trees of about ``TREE_VECTORS``. A tree consists of
pages; each page has a routing vector, a covering radius and the distance to
its parent's routing vector, and a leaf page keeps the distance of each of its
vectors to the routing vector. A search opens the page that can hold the
nearest vector first and stops when no page left can improve the k results.
The stored distances and the triangle inequality rule out pages and vectors
without computing their distances.

For the metric, each vector gets one more coordinate that gives all vectors of
a tree the same length (queries have 0 there). The nearest vector is then the
one with the largest inner product.

Blocks of queries meet every tree once; each pair returns k results per query,
from which the best k are taken.
"""

from __future__ import annotations

import heapq
import pickle
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from streamtally.llm.tables import read_columns
from streamtally.sources.sinks import materialize

TREE_VECTORS = 16_384
QUERY_BLOCK = 2048

# Entries of a page.
PAGE_ENTRIES = 256

# Share by which computed distances may be off.
ROUNDING = 1e-9


class Page(NamedTuple):
    """``entries`` are child pages or numbers of vectors, ``to_parent`` their distances to this page's routing vector."""

    leaf: bool
    entries: np.ndarray
    to_parent: np.ndarray
    radius: np.ndarray | None


class MTree:
    """M-tree over integer vectors; equal vectors share one entry, which keeps the smallest ``k + 1`` ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        order = np.lexsort((ids, *vectors.T[::-1]))
        ids, vectors = ids[order], vectors[order]
        new = np.r_[True, (vectors[1:] != vectors[:-1]).any(axis=1)]
        starts = np.flatnonzero(new)
        self.ids = [own[: k + 1].tolist() for own in np.split(ids, starts[1:])]
        own = vectors[starts].astype(np.float64)
        square = (own**2).sum(axis=1)
        self.length = square.max()
        self.points = np.c_[own, np.sqrt(self.length - square)]
        self.pages: list[Page] = []
        self.routes: list[int] = []
        self.root = self._build(np.arange(len(own)), 0)

    def dump(self) -> bytes:
        return pickle.dumps(self.__dict__ | {"pages": [tuple(page) for page in self.pages]})

    @classmethod
    def load(cls, data: bytes) -> MTree:
        tree = cls.__new__(cls)
        tree.__dict__.update(pickle.loads(data))
        tree.pages = [Page(*page) for page in tree.pages]
        return tree

    def _distance(self, rows: np.ndarray, to: int) -> np.ndarray:
        return np.sqrt(((self.points[rows] - self.points[to]) ** 2).sum(axis=1))

    def _build(self, rows: np.ndarray, route: int) -> int:
        """Page over ``rows`` with routing vector ``route``."""
        if len(rows) <= PAGE_ENTRIES:
            page = Page(True, rows, self._distance(rows, route), None)
        else:
            seeds = rows[np.linspace(0, len(rows) - 1, min(PAGE_ENTRIES, -(-len(rows) // PAGE_ENTRIES) + 1)).astype(int)]
            squares = (self.points[seeds] ** 2).sum(axis=1)
            nearest = (squares - 2 * self.points[rows] @ self.points[seeds].T).argmin(axis=1)
            groups = [(seed, rows[nearest == i]) for i, seed in enumerate(seeds) if (nearest == i).any()]
            if len(groups) == 1:
                groups = [(part[0], part) for part in np.array_split(rows, 2)]
            children = [self._build(part, seed) for seed, part in groups]
            radius = np.array([self._distance(part, seed).max() for seed, part in groups])
            page = Page(False, np.array(children), self._distance(np.array([s for s, _ in groups]), route), radius)
        self.pages.append(page)
        self.routes.append(int(route))
        return len(self.pages) - 1

    def search(self, query: np.ndarray, own_id: int, k: int) -> list[tuple[int, int]]:
        """The k best (score, id), highest score first, ties by id, without ``own_id``."""
        point = np.r_[query.astype(np.float64), 0.0]
        reach = float((point**2).sum() + self.length)
        slack = ROUNDING * (1 + reach**0.5)
        best: list[tuple[int, int]] = []  # (-score, id)
        limit = np.inf  # distance of the k-th result

        def distance(rows: np.ndarray | int) -> np.ndarray:
            return np.sqrt(np.maximum(reach - 2 * (self.points[rows] @ point), 0))

        heap = [(0.0, self.root, float(distance(self.routes[self.root])))]
        while heap:
            least, number, to_route = heapq.heappop(heap)
            if least > limit + slack:
                break
            page = self.pages[number]
            gap = np.abs(to_route - page.to_parent)
            if page.leaf:
                rows = page.entries[gap <= limit + slack]
                scores = self.points[rows] @ point
                if len(best) == k:
                    near = scores >= -best[-1][0]
                    rows, scores = rows[near], scores[near]
                if len(rows) > k:  # vectors differ, so k + 1 of them and their ties hold all results
                    near = scores >= np.partition(scores, -k - 1)[-k - 1]
                    rows, scores = rows[near], scores[near]
                found = [(-round(s), i) for r, s in zip(rows.tolist(), scores.tolist(), strict=True) for i in self.ids[r] if i != own_id]
                if found:
                    best = sorted(best + found)[:k]
                    if len(best) == k:
                        limit = max(reach + 2 * best[-1][0], 0) ** 0.5
                continue
            near = gap - page.radius <= limit + slack
            children = page.entries[near]
            if len(children):
                away = distance(np.array([self.routes[c] for c in children]))
                for child, d, r in zip(children.tolist(), away.tolist(), page.radius[near].tolist(), strict=True):
                    if d - r <= limit + slack:
                        heapq.heappush(heap, (max(d - r, 0.0), child, d))
        return [(-s, i) for s, i in best]


def _usable(vector: str) -> Column:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.col(vector).isNotNull() & (F.size(vector) > 0) & F.forall(vector, finite)


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Rows of equal length; shorter vectors end in zeros."""
    size = max(map(len, vectors))
    return np.stack([np.pad(np.asarray(v, dtype=np.int64), (0, size - len(v))) for v in vectors])


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` best partners of every query.

    ``vectors`` has vec_id and embedding. Components become
    ``floor(scale * x)`` and the score is their inner product; ties go to the
    smaller id. A query is never its own partner. Vectors that are null or
    hold null or non-finite components take no part, nor do rows without an
    id. Rows that repeat an id count once, with the smallest of their vectors.
    """
    spark = vectors.sparkSession
    whole = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))
    usable = vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & _usable("embedding"))
    points = materialize(spark, usable.groupBy("vec_id").agg(F.min(whole).alias("point")), "vectors")
    n, asked = points.agg(F.count("*"), F.count(F.when(is_query, 1))).first()
    trees, blocks = max(1, -(-n // TREE_VECTORS)), max(1, -(-asked // QUERY_BLOCK))

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        tree = MTree(rows["vec_id"].to_numpy(), _matrix(rows["point"]), k)
        return pd.DataFrame({"tree": [key[0]], "pages": [tree.dump()]})

    def search(key: tuple, tree: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(tree) and len(queries):
            own = MTree.load(tree["pages"].iloc[0])
            width = own.points.shape[1] - 1
            for query_id, point in zip(queries["query_id"], queries["point"], strict=True):
                query = np.zeros(width, dtype=np.int64)
                query[: len(point)] = point[:width]
                found += [(query_id, i, s) for s, i in own.search(query, query_id, k)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    hashed = F.xxhash64("vec_id")
    forest = points.groupBy(F.pmod(hashed, F.lit(trees)).alias("tree")).applyInPandas(build, "tree long, pages binary")
    forest = materialize(spark, forest, "metric-trees")
    upto = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    queries = points.where(is_query).select(F.col("vec_id").alias("query_id"), "point", F.pmod(hashed, F.lit(blocks)).alias("block"))
    pairs = forest.withColumn("block", upto(blocks)).groupBy("tree", "block").cogroup(
        queries.withColumn("tree", upto(trees)).groupBy("tree", "block")
    )
    found = pairs.applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best partners of every fiftieth embedding among all: query_id, rank, vec_id, score."""
    vectors = read_columns(spark, folder, "embeddings", "vec_id", "embedding")
    return top_k(vectors, F.col("vec_id") % 50 == 0)
