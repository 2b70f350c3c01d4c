"""Nearest neighbours by counting collisions on random lines.

Every vector is projected on a number of random lines, and each line keeps its
positions as one sorted array. A search opens a window around the query on every
line and counts how many windows each vector lies in. Vectors near the query
collide on most lines, so those that reach a threshold are compared exactly. The
windows then widen, reading only what is new at both ends, until they are as wide
as the distances found so far require.

Base vectors are dealt into blocks, each with its own arrays, and the query set is
dealt into blocks as well, so memory is bounded and every pair of blocks is one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import cache
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.vectors import matrix, usable
from larder.sources.tables import load

NEIGHBOURS = 10
LINES = 96
THRESHOLD = 64  # windows, of those on all lines, that a vector must lie in to be compared
MISSED = 0.03  # chance that a vector nearer than those found stays below the threshold
BASE_BLOCK, QUERY_BLOCK = 8192, 4096
SCHEMA = "query_id long, vec_id long, score double"


@cache
def _reach() -> float:
    """Half a window's width, as a multiple of the distance at which a vector is still found."""
    def below(p: float) -> float:
        return sum(math.comb(LINES, n) * p ** n * (1 - p) ** (LINES - n) for n in range(THRESHOLD))

    low, high = THRESHOLD / LINES, 1.0
    for _ in range(40):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) > MISSED else (low, middle)
    return NormalDist().inv_cdf((1 + high) / 2)


class _Block:
    """The sorted positions of a block's vectors on all lines, one line after another in one array."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.lines = np.random.default_rng(7).standard_normal((vectors.shape[1], LINES))
        places = (vectors @ self.lines).T
        self.low, self.high = places.min(), places.max()
        self.shift = np.arange(LINES) * (self.high - self.low + 1) * 2
        self.order = np.argsort(places, axis=1, kind="stable")
        self.places = (np.take_along_axis(places, self.order, axis=1) + self.shift[:, None]).ravel()
        self.order = self.order.ravel()
        self.start = places.std() / 2

    def nearest(self, own: int, query: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the nearest vectors found, nearest first."""
        centre, width = query @ self.lines, self.start
        inner = np.searchsorted(self.places, np.clip(centre, self.low, self.high) + self.shift)
        left = right = inner
        collisions, distances = np.zeros(len(self.ids), np.int64), np.full(len(self.ids), np.nan)
        other = self.ids != own
        while True:
            ends = [np.searchsorted(self.places, np.clip(edge, self.low - 0.5, self.high + 0.5) + self.shift, side)
                    for edge, side in ((centre - width, "left"), (centre + width, "right"))]
            outer = np.minimum(ends[0], left), np.maximum(ends[1], right)
            new = [self.order[a:b] for a, b in zip(np.concatenate((outer[0], right)), np.concatenate((left, outer[1]))) if a < b]
            left, right = outer
            if new:
                collisions += np.bincount(np.concatenate(new), minlength=len(collisions))
            fresh = np.flatnonzero((collisions >= THRESHOLD) & np.isnan(distances) & other)
            distances[fresh] = np.sqrt(((self.vectors[fresh] - query) ** 2).sum(axis=1))
            found = np.flatnonzero(~np.isnan(distances))
            if (right - left).sum() == len(self.order):
                break  # every window holds the whole block
            if len(found) >= count:
                needed = _reach() * np.partition(distances[found], count - 1)[count - 1]
                if width >= needed:
                    break
                width = needed
            else:
                width *= 1.5
        best = found[np.lexsort((self.ids[found], distances[found]))[:count]]
        return self.ids[best], distances[best]


def _search(count: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(base: pa.Table, queries: pa.Table) -> pa.Table:
        asked, ids, scores = [], [], []
        if len(base) and len(queries):
            block = _Block(base["vec_id"].to_numpy(), _vectors(base))
            for own, query in zip(queries["vec_id"].to_pylist(), _vectors(queries)):
                near, distances = block.nearest(own, query, count)
                asked += [own] * len(near)
                ids += near.tolist()
                scores += distances.tolist()
        return pa.table({"query_id": pa.array(asked, pa.int64()), "vec_id": pa.array(ids, pa.int64()),
                         "score": pa.array(scores, pa.float64())})
    return search


def _vectors(table: pa.Table) -> np.ndarray:
    return matrix(table["embedding"].combine_chunks()).astype(np.float64)


def nearest_neighbours(base: DataFrame, queries: DataFrame, count: int = NEIGHBOURS) -> DataFrame:
    """The ``count`` nearest rows of ``base`` for each row of ``queries``, both (vec_id, embedding).

    Returns query_id, rank (from 1), vec_id and score, the exact Euclidean
    distance; ties go to the smaller vec_id. Rows with the query's own vec_id are
    no candidates. Vectors that are null, zero or not finite take no part, nor do
    rows without a vec_id; vectors are only compared with those of their own length. Of
    queries that share a vec_id the smallest vector counts.
    """
    taken = usable("embedding") & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()
    base = base.select("vec_id", "embedding").filter(taken)
    queries = queries.select("vec_id", "embedding").filter(taken).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    base_blocks, query_blocks = (max(1, -(-frame.count() // size)) for frame, size in ((base, BASE_BLOCK), (queries, QUERY_BLOCK)))

    def dealt(blocks: int) -> Column:  # by row, not by value, so that repeated rows spread too
        return F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks))

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))

    keys = [F.size("embedding").alias("length"), "base_block", "query_block"]
    left = base.withColumn("base_block", dealt(base_blocks)).withColumn("query_block", every(query_blocks))
    right = queries.withColumn("query_block", dealt(query_blocks)).withColumn("base_block", every(base_blocks))
    found = left.select("vec_id", "embedding", *keys).groupBy("length", "base_block", "query_block").cogroup(
        right.select("vec_id", "embedding", *keys).groupBy("length", "base_block", "query_block")).applyInArrow(_search(count), SCHEMA)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))  # ``count`` rows a block at most
    return found.withColumn("rank", rank).filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest of all ``embeddings`` for every row whose vec_id is divisible by 100."""
    vectors = load(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"))
