"""K-means over integer vectors, exact to the last bit, with an equal-average equal-variance search.

Centroids are sorted by the mean of their components. A vector looks at them from
its own mean outwards. Two vectors are at least as far apart as their means and
deviations are, so most centroids are rejected by two numbers, and the search ends
where the means alone are too far apart. Distances of the others are computed in
whole numbers, so results do not depend on how rows are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.vectors import matrix, usable
from larder.sources.tables import ensure_checkpoint_dir, load

DIMENSIONS = 64
SCALE = 64
CLUSTERS = 16
ROUNDS = 3
LARGEST = 1 << 27  # components beyond this count as this, so that a squared distance fits 64 bits


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """Each component times 64, rounded down."""
    return np.clip(np.floor(vectors.astype(np.float64) * SCALE), -LARGEST, LARGEST).astype(np.int64)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each vector's nearest centroid (the smaller one on ties) and the squared distance."""
    root = np.sqrt(vectors.shape[1])

    def shape(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        means = points.mean(axis=1)
        return means * root, np.sqrt(((points - means[:, None]) ** 2).sum(axis=1))

    mean, deviation = shape(vectors)
    centre_mean, centre_deviation = shape(centroids)
    order = np.argsort(centre_mean, kind="stable")
    centre_mean, centre_deviation = centre_mean[order], centre_deviation[order]
    best, found = np.full(len(vectors), np.iinfo(np.int64).max), np.full(len(vectors), len(centroids))
    right = np.searchsorted(centre_mean, mean)
    left, searching = right - 1, np.arange(len(vectors))
    padded = np.concatenate((centre_mean, [np.inf, -np.inf]))  # positions len(centroids) and -1
    while len(searching):
        below, above = mean[searching] - padded[left[searching]], padded[right[searching]] - mean[searching]
        down = below <= above
        at, gap = np.where(down, left[searching], right[searching]), np.minimum(below, above)
        left[searching] -= down
        right[searching] += ~down
        limit = np.sqrt(best[searching].astype(np.float64)) * (1 + 1e-9) + 1e-6  # never rejects by a rounding error
        going = gap <= limit
        going &= np.isfinite(gap)
        searching, at, gap, limit = searching[going], at[going], gap[going], limit[going]
        near = np.hypot(gap, deviation[searching] - centre_deviation[at]) <= limit
        rows, number = searching[near], order[at[near]]
        distance = ((vectors[rows] - centroids[number]) ** 2).sum(axis=1)
        better = (distance < best[rows]) | ((distance == best[rows]) & (number < found[rows]))
        best[rows[better]], found[rows[better]] = distance[better], number[better]
    return found, best


def _assigned(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, distance = nearest(whole_numbers(matrix(batch.column(1))), centroids)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int32()), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])
    return assign


def _summed(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            vectors = whole_numbers(matrix(batch.column(1)))
            found, _ = nearest(vectors, centroids)
            for number in np.unique(found):
                sums[number] += vectors[found == number].sum(axis=0)
            counts += np.bincount(found, minlength=len(centroids))
        for number in np.flatnonzero(counts):
            yield pa.RecordBatch.from_pydict({"cluster": pa.array([number], pa.int32()), "rows": pa.array([counts[number]]),
                                              "sums": pa.array([sums[number].tolist()], pa.list_(pa.int64()))})
    return add


def cluster_vectors(frame: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """Assign each usable row of ``frame`` (vec_id, embedding) to one of ``clusters`` centroids.

    Usable vectors have 64 components, none null or not finite; other rows are
    left out. The first centroids are the vectors whose hashed ids are smallest (a
    missing id hashes as no text; equal ids are told apart by their vectors), or
    all, if there are fewer. Each round replaces a centroid by the rounded-down mean of its vectors.
    Returns (vec_id, cluster, distance), distance being squared, and the last centroids.
    """
    kept = frame.select("vec_id", "embedding").filter((F.size("embedding") == DIMENSIONS) & usable("embedding"))
    ticket = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(ticket, "embedding").limit(clusters).select("embedding").collect()
    centroids = whole_numbers(np.array([row[0] for row in first], np.float64).reshape(-1, DIMENSIONS))
    for _ in range(rounds if len(centroids) else 0):
        partial = kept.mapInArrow(_summed(centroids), "cluster int, rows long, sums array<long>")
        totals = partial.groupBy("cluster").agg(F.sum("rows").alias("rows"), *[F.sum(F.col("sums")[i]) for i in range(DIMENSIONS)])
        for cluster, count, *sums in totals.collect():  # one row for each centroid
            centroids[cluster] = [total // count for total in sums]
    return kept.mapInArrow(_assigned(centroids), "vec_id long, cluster int, distance long"), centroids


def cluster_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster all ``embeddings``: vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256.

    The inertias are the distances summed over a row's cluster and over all rows.
    """
    ensure_checkpoint_dir(spark)
    assigned, centroids = cluster_vectors(load(spark, tables_dir, "embeddings"))
    assigned = assigned.checkpoint()
    inertia = {row["cluster"]: row["d"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
    total = sum(inertia.values())
    clusters = spark.createDataFrame(
        [(n, inertia.get(n, 0), total, sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for n, c in enumerate(centroids)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
