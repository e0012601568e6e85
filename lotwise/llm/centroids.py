"""Cluster embeddings around centroids, in exact integer arithmetic with a table of pivot distances.

Each vector's distances to a few fixed pivots are worked out once and stored
beside it. In every round, the difference between a vector's and a centroid's
distance to the same pivot is a lower bound of the distance between the two, so
most centroids are ruled out without reading the vector's components. Those that
remain get their exact distance.

Vectors never leave their partition: a round sends the centroids out and brings
one sum for each centroid and component back.

Defined results: a vector counts if it has exactly ``SIZE`` components, none of
them null, not a number or beyond ``MOST`` (where exact distances would no longer
fit 64 bits); others have no row. Repeated rows are vectors like any other. With
fewer vectors than centroids there are fewer centroids; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.common import read_table, scratch_folder

SIZE = 64
SCALE = 1024
MOST = float(1 << 17)
PIVOTS = 8
CANDIDATES = 64


def _rows(column: pa.ListArray, width: int, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(kind)


def _squared(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    apart = vectors - point
    return np.einsum("ij,ij->i", apart, apart)


def _distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([_squared(vectors, p) for p in points], axis=1).astype(np.float64))


def choose_pivots(candidates: np.ndarray) -> np.ndarray:
    """Vectors far from each other, each the one with the largest sum of distances to those before."""
    chosen, total = [0], np.zeros(len(candidates))
    while len(chosen) < min(PIVOTS, len(candidates)):
        total += _distances(candidates, candidates[chosen[-1:]])[:, 0]
        total[chosen] = -1
        chosen.append(int(np.argmax(total)))
    return candidates[chosen]


def nearest(vectors: np.ndarray, stored: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the smaller number in a tie, and the squared distance to it."""
    by_pivot = _distances(centroids, pivots)
    bound = np.abs(stored[:, None, :] - by_pivot[None, :, :]).max(axis=2)
    # Square roots are rounded, so a bound has to be beaten clearly.
    bound -= 1e-6 + 1e-9 * stored.max(axis=1, keepdims=True)
    label = np.argmin(bound, axis=1)
    best = _squared(vectors, centroids[label])
    tried = label.copy()
    for c, centroid in enumerate(centroids):
        left = np.flatnonzero((bound[:, c] <= np.sqrt(best.astype(np.float64))) & (tried != c))
        exact = _squared(vectors[left], centroid)
        better = (exact < best[left]) | ((exact == best[left]) & (c < label[left]))
        label[left[better]], best[left[better]] = c, exact[better]
    return label, best


def _whole_vectors(embeddings: DataFrame) -> DataFrame:
    """``(vec_id, v)`` of the vectors that count, in whole numbers."""
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= MOST))
    kept = embeddings.where((F.size("embedding") == SIZE) & whole)
    return kept.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int")).alias("v"))


def cluster_vectors(embeddings: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """``(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256)`` for each vector that counts.

    The centroids start as the ``k`` vectors whose ids hash lowest with ``seed``.
    """
    spark = embeddings.sparkSession
    vectors = _whole_vectors(embeddings)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(order.asc_nulls_last(), "v").limit(max(k, CANDIDATES)).select("v").collect()
    known = np.array([row["v"] for row in first], dtype=np.int64).reshape(-1, SIZE)
    centroids, pivots = known[:k], choose_pivots(known) if len(known) else known

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            to_pivots = _distances(_rows(batch["v"], SIZE, np.int64), pivots)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["v"], pa.array(list(to_pivots), pa.list_(pa.float64()))], ["vec_id", "v", "to_pivots"])

    folder = scratch_folder(spark, "vectors")
    vectors.mapInArrow(measure, "vec_id long, v array<int>, to_pivots array<double>").write.parquet(folder)
    stored = spark.read.parquet(folder)

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        v = _rows(batch["v"], SIZE, np.int64)
        return v, *nearest(v, _rows(batch["to_pivots"], len(pivots), np.float64), centroids, pivots)

    for _ in range(rounds):

        def gather(batches: Iterator[pa.RecordBatch], centroids=centroids) -> Iterator[pa.RecordBatch]:
            total, n = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
            for batch in batches:
                v, label, _ = assigned(batch, centroids)
                n += np.bincount(label, minlength=len(n))
                for c in np.unique(label):
                    total[c] += v[label == c].sum(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(n))), pa.array(n), pa.array(list(total), pa.list_(pa.int64()))], ["cluster", "n", "total"])

        parts = stored.select("v", "to_pivots").mapInArrow(gather, "cluster long, n long, total array<long>")
        sums = (
            parts.select("cluster", "n", F.posexplode("total").alias("at", "value"))
            .groupBy("cluster", "at")
            .agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value"), F.sum("n").alias("n"))
            .where("n > 0")
            .collect()
        )
        moved = centroids.copy()
        for row in sums:
            moved[row["cluster"], row["at"]] = int(row["value"]) // row["n"]
        if np.array_equal(moved, centroids):
            break
        centroids = moved

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, label, distance = assigned(batch, centroids)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(label.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    folder = scratch_folder(spark, "clusters")
    stored.mapInArrow(place, "vec_id long, cluster int, distance long").write.parquet(folder)
    placed = spark.read.parquet(folder)
    inertia = dict(placed.groupBy("cluster").agg(F.sum("distance")).collect())
    marks = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    rows = [(c, n, sum(inertia.values()), marks[c]) for c, n in inertia.items()]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each of ``embeddings`` with its cluster, the distance to its centroid and the clusters' inertia."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"))
