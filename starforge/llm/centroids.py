"""Cluster vectors around centroids, skipping centroids that can't be the nearest.

Centroids are sorted by the mean of their components.  For each vector the
search starts at the vector's own mean and goes outwards.  The difference of two
means bounds the distance from below, so the search ends once that bound
exceeds the best distance found.  Centroids on the way whose components deviate
from their mean much more or less than the vector's are skipped as well.  What
is left is compared in whole numbers, so results are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.metric_tree import whole_vectors
from starforge.llm.tables import read_table
from starforge.operators.keys import pin

CLUSTERS = 16
ROUNDS = 3
SEED = 1
COMPONENTS = 64
_SLACK = 1 + 1e-9


class CentroidSearch:
    """Nearest centroids by squared distance; ties go to the smaller centroid number."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        sums = centroids.sum(axis=1)
        self._by_mean = np.argsort(sums, kind="stable")
        self._sums = sums[self._by_mean].astype(np.float64)
        self._deviations = self._deviation(centroids)[self._by_mean]
        self.compared = 0

    @staticmethod
    def _deviation(vectors: np.ndarray) -> np.ndarray:
        """Length of each vector once its mean is taken off every component."""
        centred = vectors - vectors.mean(axis=1, keepdims=True)
        return np.sqrt((centred ** 2).sum(axis=1))

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each vector's nearest centroid."""
        n, size = vectors.shape
        sums, deviations = vectors.sum(axis=1).astype(np.float64), self._deviation(vectors)
        number, best = np.full(n, len(self.centroids)), np.full(n, np.iinfo(np.int64).max)
        padded = np.concatenate([[-np.inf], self._sums, [np.inf]])
        above = np.searchsorted(self._sums, sums)
        below = above - 1
        rows = np.arange(n)
        while len(rows):
            down, up = sums[rows] - padded[below[rows] + 1], padded[above[rows] + 1] - sums[rows]
            from_mean = np.minimum(down, up) ** 2 / size
            reach = best[rows] * _SLACK
            in_reach = from_mean <= reach  # centroids further out have means further away still
            rows, from_mean, reach, lower = rows[in_reach], from_mean[in_reach], reach[in_reach], (down <= up)[in_reach]
            place = np.where(lower, below[rows], above[rows])
            below[rows] -= lower
            above[rows] += ~lower
            close = from_mean + (deviations[rows] - self._deviations[place]) ** 2 <= reach + 1e-6
            at, tried = rows[close], self._by_mean[place[close]]
            apart = vectors[at] - self.centroids[tried]
            distance = np.einsum("ij,ij->i", apart, apart)
            self.compared += len(at)
            better = (distance < best[at]) | ((distance == best[at]) & (tried < number[at]))
            number[at[better]], best[at[better]] = tried[better], distance[better]
        return number, best


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose id and seed have the smallest SHA-256, in that order."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    return np.array([r["vector"] for r in vectors.orderBy(drawn, "vector").limit(clusters).collect()], dtype=np.int64)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's vectors averaged, component by component, and rounded down; empty ones stay.

    Every task adds up its own vectors first, so a large cluster is never gathered.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, sums = CentroidSearch(centroids), np.zeros_like(centroids)
        counts = np.zeros(len(centroids), dtype=np.int64)
        for batch in batches:
            own = _matrix(batch.column("vector"))
            number, _ = search.nearest(own)
            np.add.at(sums, number, own)
            counts += np.bincount(number, minlength=len(counts))
        for k in np.flatnonzero(counts):
            yield pa.RecordBatch.from_pydict({"cluster": [k], "n": [counts[k]], "sums": [sums[k]]}, schema=pa.schema(
                {"cluster": pa.int64(), "n": pa.int64(), "sums": pa.list_(pa.int64())}))

    parts = vectors.select("vector").mapInArrow(add_up, "cluster long, n long, sums array<long>")
    totals = (parts.select("cluster", "n", F.posexplode("sums").alias("at", "part"))
              .groupBy("cluster", "at").agg(F.sum("part").alias("total"), F.sum("n").alias("n")))
    moved = centroids.copy()
    for r in totals.collect():  # one number per centroid and component
        moved[r["cluster"], r["at"]] = r["total"] // r["n"]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED) -> DataFrame:
    """One row per vector: vec_id, cluster, distance (squared), cluster_inertia, inertia and centroid_sha256.

    ``vectors`` has vec_id and vector (array of long, one length throughout,
    components under 2^27 in size).  Other columns are ignored.  The first
    centroids are ``clusters`` of the vectors, or all if there are fewer; each
    round assigns all vectors and moves the centroids, and a last assignment
    follows.  Repeated rows count each time and give a row each.  The inertias
    sum the distances of a cluster and of all vectors.  An empty table gives no rows.
    """
    spark = vectors.sparkSession
    out = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, cluster int, distance long"
    centroids = first_centroids(vectors, clusters, seed)
    if not len(centroids):
        return spark.createDataFrame([], f"{out}, cluster_inertia long, inertia long, centroid_sha256 string")
    for _ in range(rounds):
        centroids = moved_centroids(vectors, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = CentroidSearch(centroids)
        for batch in batches:
            number, distance = search.nearest(_matrix(batch.column("vector")))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(number, pa.int32()), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    assigned = pin(vectors.select("vec_id", "vector").mapInArrow(assign, out))
    inertia = {r["cluster"]: int(r["inertia"]) for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digest = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    described = spark.createDataFrame([(k, own, sum(inertia.values()), digest[k]) for k, own in inertia.items()],
                                      "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(described), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of all embeddings that have every component."""
    return cluster_vectors(whole_vectors(read_table(spark, folder, "embeddings")).where(F.size("vector") == COMPONENTS))
