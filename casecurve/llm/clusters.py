"""Centroid clustering of integer vectors, with Ptolemaic pivots.

For any four points, Ptolemy's inequality bounds one product of distances by two others.
With a pair of pivots whose distances to a vector and to a centroid are known, it gives a
lower bound of the distance between these two. The vectors' distances to the pivots are computed
once and kept; in every round only centroids whose bound is not above the best
distance so far are compared exactly.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casecurve.llm.storage import stored
from casecurve.llm.vectors import usable_rows

BLOCK = "ids binary, vectors binary, pivots binary"
ASSIGNED = "id long, cluster int, distance long"
SUMS = "cluster int, dimension int, size long, total long"
#: Relative room for rounding in the bounds; double precision needs about a hundredth of it.
ROOM = 2.0**-44


def squares(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Exact squared distances between integer vectors, given as doubles, and a point."""
    reach = np.abs(vectors).max(initial=0) + np.abs(point).max(initial=0)
    if reach**2 * len(point) >= 2.0**53:
        vectors, point = (np.vectorize(int, otypes=[object])(x) for x in (vectors, point))
    apart = vectors - point
    return (apart * apart).sum(axis=1)


class Pivots:
    """Fixed points near which the centroids will lie, each paired with some others.

    A bound is the tighter the nearer the centroid is to a pivot. So the pivots are
    the centroids of a sample after the same number of rounds.
    """

    def __init__(self, sample: np.ndarray, k: int, rounds: int, partners: int = 3):
        points = sample[:k]
        for _ in range(rounds):
            cluster = np.stack([squares(sample, p) for p in points], axis=1).argmin(axis=1)
            points = np.array([np.floor(sample[cluster == c].mean(axis=0)) if (cluster == c).any() else p for c, p in enumerate(points)])
        self.points = np.unique(points, axis=0)
        self.between = self.distances(self.points)
        self.partners = np.argsort(-self.between, axis=1, kind="stable")[:, : min(partners, len(self.points) - 1)]

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        return np.sqrt(np.stack([squares(vectors, p).astype(float) for p in self.points], axis=1))

    def bounds(self, vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        """Lower bounds of all squared distances, from both sides' distances to the pivots."""
        low = np.zeros((len(centroids), len(vectors)))
        columns = np.ascontiguousarray(vectors.T)
        for c, own in enumerate(centroids):
            near = int(own.argmin())
            for other in self.partners[near].tolist():
                x, y = columns[near] * own[other], columns[other] * own[near]
                np.maximum(low[c], (np.abs(x - y) - ROOM * (x + y)) / self.between[near, other], out=low[c])
        return (low * low * (1 - ROOM)).T


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: Pivots):
    """Each vector's nearest centroid (the first of equally near ones) and exact squared distance."""
    low = pivots.bounds(to_pivots, pivots.distances(centroids))
    cluster = np.full(len(vectors), len(centroids))
    best = np.full(len(vectors), np.inf, dtype=object if np.abs(vectors).max(initial=0) >= 2.0**22 else float)
    # Centroids that are likely near come first, so that more of the others are ruled out.
    for c in np.argsort(low.sum(axis=0), kind="stable").tolist():
        able = np.flatnonzero(low[:, c] <= best)
        exact = squares(vectors[able], centroids[c])
        better = (exact < best[able]) | ((exact == best[able]) & (c < cluster[able]))
        best[able[better]], cluster[able[better]] = exact[better], c
    return cluster, best


def _blocks(batches, pivots: Pivots, scale: float, size: int = 4096):
    import pyarrow as pa

    width = pivots.points.shape[1]
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            part = batch.slice(start, size)
            rows, matrix = usable_rows(part.column(1))
            if len(rows):
                ids = part.column(0).to_numpy(zero_copy_only=False)[rows].astype(np.int64)
                vectors = np.floor(scale * matrix[:, :width])
                columns = [[x.tobytes()] for x in (ids, vectors, pivots.distances(vectors))]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in columns], ["ids", "vectors", "pivots"])


def _read(batches, width: int):
    """The stored blocks, one by one, as ids, vectors and their distances to the pivots."""
    for batch in batches:
        for i in range(batch.num_rows):
            ids, vectors, pivots = (np.frombuffer(c[i].as_buffer(), dtype=t) for c, t in zip(batch.columns, (np.int64, float, float)))
            yield ids, vectors.reshape(len(ids), width), pivots.reshape(len(ids), -1)


def _sums(batches, centroids: np.ndarray, pivots: Pivots):
    import pyarrow as pa

    sizes, totals = np.zeros(len(centroids), dtype=np.int64), np.zeros(centroids.shape, dtype=np.int64)
    for _, vectors, to_pivots in _read(batches, centroids.shape[1]):
        cluster, _ = nearest(vectors, to_pivots, centroids, pivots)
        sizes += np.bincount(cluster, minlength=len(sizes))
        np.add.at(totals, cluster, vectors.astype(np.int64))
    cluster, dimension = (x.ravel() for x in np.indices(totals.shape))
    columns = [cluster.astype(np.int32), dimension.astype(np.int32), sizes[cluster], totals.ravel()]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cluster", "dimension", "size", "total"])


def _assigned(batches, centroids: np.ndarray, pivots: Pivots):
    import pyarrow as pa

    for ids, vectors, to_pivots in _read(batches, centroids.shape[1]):
        cluster, distance = nearest(vectors, to_pivots, centroids, pivots)
        columns = [pa.array(ids), pa.array(cluster.astype(np.int32)), pa.array([int(d) for d in distance], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["id", "cluster", "distance"])


class Clusters(NamedTuple):
    #: ``id``, ``cluster`` and squared ``distance`` of every vector.
    vectors: DataFrame
    #: The final centroids by cluster, as lists of integers.
    centroids: list[list[int]]


def cluster_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    width: int = 64,
    k: int = 40,
    rounds: int = 5,
    seed: str = "2",
    scale: int = 256,
    sample: int = 8192,
) -> Clusters:
    """Assign every vector to the nearest of ``k`` centroids after ``rounds`` rounds of k-means.

    Components are scaled and rounded down to integers, and all sums and distances are
    exact. The first centroids are the vectors whose ids have the smallest SHA-256 with
    the seed. A round assigns all vectors (ties go to the smaller cluster) and moves each
    centroid to its vectors' average, rounded down; one without vectors stays.

    Vectors of another width, null ones and those with null or non-finite components take no
    part, nor do rows without an id. Rows that share an id are vectors of their own. With
    fewer than ``k`` vectors there are as many clusters; without any, the result is empty.
    Squared distances must fit a long. The pivots come from the first ``sample`` vectors in the
    order of the hashes; they only decide how many comparisons are spared.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    usable = f"id IS NOT NULL AND size(vector) = {width} AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    rows = rows.where(usable)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    # Written down first: a limit that is collected at once sends so many rows of every task to the driver.
    first = stored(rows.withColumn("hash", order).orderBy("hash", "vector").limit(max(sample, k)), "first-vectors").collect()
    first.sort(key=lambda r: (r.hash, r.vector))
    if not first:
        return Clusters(rows.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), [])
    drawn = np.floor(scale * np.array([r.vector for r in first]))
    centroids, pivots = drawn[:k], Pivots(drawn, k, rounds)
    blocks = stored(rows.mapInArrow(lambda b: _blocks(b, pivots, scale), BLOCK), "vector-blocks")
    for _ in range(rounds):
        now = centroids
        sums = blocks.mapInArrow(lambda b: _sums(b, now, pivots), SUMS).groupBy("cluster", "dimension")
        # At most k times the width rows.
        centroids = now.copy()
        for r in sums.agg(F.sum("size").alias("size"), F.sum("total").alias("total")).where("size > 0").collect():
            centroids[r.cluster, r.dimension] = r.total // r["size"]
    found = blocks.mapInArrow(lambda b: _assigned(b, centroids, pivots), ASSIGNED)
    return Clusters(found, [[int(x) for x in c] for c in centroids])
