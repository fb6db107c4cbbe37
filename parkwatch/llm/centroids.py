"""Centroid clustering of embeddings in exact integer arithmetic.

Comparing every vector with every centroid in all dimensions is the cost of k-means. Here a few
pivots are fixed once, and each vector keeps its distances to them as the apex of a simplex over
the pivots: a short row of coordinates. The distance between two apexes is a lower bound of the
distance between the vectors, and with one of them mirrored at the pivots' plane it is an upper
bound. Centroids whose lower bound exceeds the least upper bound are ruled out; the few left are
compared exactly. Vectors never move: a round sends one sum per cluster and task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkwatch.llm.storage import stored
from parkwatch.llm.words import quoted

DIMENSIONS, SCALE, CLUSTERS, ROUNDS, PIVOTS = 64, 256, 40, 5, 40
_AT_ONCE = 1 << 13  # vectors
_ROUNDING = 1e-7  # of the squared distances that a bound is made from, far above its rounding error


class Simplex:
    """Apex coordinates over pivots that are chosen, by turns, as far as possible from the plane
    through those before them."""

    def __init__(self, candidates: np.ndarray, most: int = PIVOTS):
        # ``base`` has the pivots' own coordinates, a row each but for the first, which is the origin.
        self.pivots, self.base, self.inverse = candidates[:1], np.zeros((0, 0)), np.zeros((0, 0))
        while len(self.pivots) < most:
            apexes = self.apexes(candidates)
            far = int(apexes[:, -1].argmax())
            row, height = apexes[far], apexes[far, -1]
            if height <= 1e-3 * (1 + apexes[:, -1].mean()):  # the others lie in the plane
                break
            none = np.zeros((len(self.base), 1))
            self.base = np.block([[self.base, none], [row[None]]])
            self.inverse = np.block([[self.inverse, none], [-_product(row[None, :-1], self.inverse.T) / height, np.array([[1 / height]])]])
            self.pivots = np.vstack([self.pivots, candidates[far:far + 1]])

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """A row per vector, from its distances to the pivots alone; the last entry is the height
        above the pivots' plane."""
        squared = np.stack([squared_distances(vectors, p) for p in self.pivots], axis=1).astype(float)
        inside = _product((squared[:, :1] + (self.base ** 2).sum(axis=1) - squared[:, 1:]) / 2, self.inverse)
        height = np.sqrt(np.maximum(squared[:, 0] - (inside ** 2).sum(axis=1), 0))
        return np.column_stack([inside, height])


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Dot products of the rows of ``a`` and ``b``, without the threads of a linear algebra
    library, which can hang in processes that Spark has forked."""
    return np.einsum("ij,kj->ik", a, b)


def squared_distances(vectors: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Exact as long as the result fits in 64 bits."""
    apart = vectors - to
    return np.einsum("ij,ij->i", apart, apart)


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray,
            centroid_apexes: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest centroid of each vector (ties: the first), its squared distance, and how many
    exact comparisons that took."""
    sizes = (apexes ** 2).sum(axis=1)[:, None] + (centroid_apexes ** 2).sum(axis=1)
    low = sizes - 2 * _product(apexes, centroid_apexes)
    high = low + 4 * apexes[:, -1:] * centroid_apexes[:, -1]
    slack = _ROUNDING * (1 + sizes)
    cluster = (low + high).argmin(axis=1)  # the likeliest one sets the mark for the others
    distance = squared_distances(vectors, centroids[cluster])
    possible = low - slack <= np.minimum((high + slack).min(axis=1), distance)[:, None]
    possible[np.arange(len(vectors)), cluster] = False
    for k, centroid in enumerate(centroids):
        rows = np.flatnonzero(possible[:, k])
        exact = squared_distances(vectors[rows], centroid)
        closer = (exact < distance[rows]) | ((exact == distance[rows]) & (k < cluster[rows]))
        cluster[rows[closer]], distance[rows[closer]] = k, exact[closer]
    return cluster, distance, len(vectors) + int(possible.sum())


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(at, _AT_ONCE) for at in range(0, batch.num_rows, _AT_ONCE))


def whole_numbers(vectors: DataFrame, column: str = "embedding", dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """``vec_id, vector``: the vectors with exactly so many finite components, scaled and rounded down."""
    x = F.col(quoted(column)).cast("array<double>")
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))  # NaN is above infinity
    return vectors.where((F.size(x) == dimensions) & finite).select(
        "vec_id", F.transform(x, lambda v: F.floor(v * scale).cast("long")).alias("vector"))


def _new_centroids(measured: DataFrame, centroids: np.ndarray, simplex: Simplex) -> np.ndarray:
    """Each centroid moved to the floored mean of its vectors; one without vectors stays."""
    apexes = simplex.apexes(centroids)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in _pieces(batches):
            own = _matrix(batch.column("vector"))
            cluster, _, _ = nearest(own, _matrix(batch.column("apex")), centroids, apexes)
            order = np.argsort(cluster, kind="stable")
            held, first = np.unique(cluster[order], return_index=True)
            total[held] += np.add.reduceat(own[order], first)
            n += np.bincount(cluster, minlength=len(n))
        used = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(n[used]), _lists(total[used])], ["cluster", "n", "total"])

    sums = measured.select("vector", "apex").mapInArrow(add, "cluster long, n long, total array<long>") \
        .select("cluster", F.posexplode(F.concat(F.array("n"), "total")).alias("at", "part")) \
        .groupBy("cluster", "at").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("sum")).collect()  # a row per component
    n = {row["cluster"]: int(row["sum"]) for row in sums if row["at"] == 0}
    moved = centroids.copy()
    for row in sums:
        if row["at"]:
            moved[row["cluster"], row["at"] - 1] = int(row["sum"]) // n[row["cluster"]]
    return moved


def cluster_vectors(vectors: DataFrame, column: str = "embedding", clusters: int = CLUSTERS, rounds: int = ROUNDS,
                    dimensions: int = DIMENSIONS, scale: int = SCALE, seed: int = 2) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, cluster, distance`` (squared) of every usable vector, and the final centroids.

    Vectors with null or non-finite components, or another number of them, are left out. The
    first centroids are the vectors whose ``seed`` and id have the smallest hashes, so reruns
    agree; fewer vectors than ``clusters`` give fewer clusters. Rows that share an id all stay.
    Distances must fit in 64 bits.
    """
    whole = whole_numbers(vectors, column, dimensions, scale)
    drawn = whole.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256).asc_nulls_last(),
                          "vector").limit(clusters).collect()
    centroids = np.array([r["vector"] for r in drawn], np.int64).reshape(-1, dimensions)
    if not len(centroids):
        return whole.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    simplex = Simplex(centroids)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, _lists(simplex.apexes(_matrix(batch.column("vector"))))],
                                             ["vec_id", "vector", "apex"])

    kind = dict(whole.dtypes)["vec_id"]
    measured = stored(whole.mapInArrow(measure, f"vec_id {kind}, vector array<long>, apex array<double>"), "apexes")
    for _ in range(rounds):
        centroids = _new_centroids(measured, centroids, simplex)
    apexes = simplex.apexes(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            cluster, distance, _ = nearest(_matrix(batch.column("vector")), _matrix(batch.column("apex")), centroids, apexes)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    return measured.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long"), centroids


def cluster_report(vectors: DataFrame) -> DataFrame:
    """Cluster and distance of every vector, with the summed distances of its cluster and of all,
    and the SHA-256 of its centroid."""
    assigned, centroids = cluster_vectors(vectors)
    assigned = stored(assigned, "clusters")
    names = assigned.sparkSession.createDataFrame(
        [(k, ",".join(map(str, c))) for k, c in enumerate(centroids.tolist())], "cluster int, centroid string")
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = sums.agg(F.sum("cluster_inertia")).first()[0]
    per_cluster = sums.join(names, "cluster").select(
        "cluster", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), F.sha2(F.col("centroid").cast("binary"), 256).alias("centroid_sha256"))
    return assigned.join(F.broadcast(per_cluster), "cluster").select(  # a row per cluster
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
