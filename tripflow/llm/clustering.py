"""Exact centroid clustering of integer vectors through subvector dictionaries."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.frames import stored

WIDTH = 2  # components of a subvector
ENCODED = "vec_ids array<long>, subvectors array<array<long>>, codes array<array<int>>"


def integer_vectors(embeddings: DataFrame, components: int, scale: int = 1024) -> DataFrame:
    """(vec_id, vector): the embeddings with exactly ``components`` numbers,
    none missing or without bound, each times ``scale`` and rounded down."""
    x = F.transform("embedding", lambda value: value.cast("double"))
    finite = F.forall("embedding", lambda value: value.isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf")))
    whole = embeddings.where((F.size("embedding") == components) & finite)
    return whole.select("vec_id", F.transform(x, lambda value: F.floor(value * scale)).alias("vector"))


def encoded(vectors: DataFrame, components: int) -> DataFrame:
    """Runs of vectors, one a row: for each ``WIDTH`` components, the distinct
    subvectors of the run and the place of each vector's own among them."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            table = batch.column("vector").flatten().to_numpy().reshape(-1, components)
            blocks = [np.unique(table[:, at : at + WIDTH], axis=0, return_inverse=True) for at in range(0, components, WIDTH)]
            row = {
                "vec_ids": batch.column("vec_id").to_pylist(),
                "subvectors": [distinct.ravel() for distinct, _ in blocks],
                "codes": [codes.ravel().astype(np.int32) for _, codes in blocks],
            }
            kinds = {"vec_ids": pa.list_(pa.int64()), "subvectors": pa.list_(pa.list_(pa.int64())), "codes": pa.list_(pa.list_(pa.int32()))}
            yield pa.RecordBatch.from_arrays([pa.array([row[name]], kind) for name, kind in kinds.items()], names=list(kinds))

    return vectors.mapInArrow(runs, ENCODED)


class Run:
    """One row of ``encoded``, and its vectors' nearest centroids."""

    def __init__(self, batch: pa.RecordBatch, row: int, centroids: np.ndarray):
        arrays = lambda name: [part.values.to_numpy() for part in batch.column(name)[row]]
        self.vec_ids = batch.column("vec_ids")[row].values
        self.codes, self.subvectors = arrays("codes"), []
        distances = np.zeros((len(self.vec_ids), len(centroids)), np.int64)
        for block, (flat, codes) in enumerate(zip(arrays("subvectors"), self.codes, strict=True)):
            at = slice(block * WIDTH, (block + 1) * WIDTH)
            distinct = flat.reshape(-1, len(centroids[0, at]))
            apart = distinct[:, None, :] - centroids[None, :, at]
            distances += (apart * apart).sum(axis=2)[codes]  # once for each distinct subvector
            self.subvectors.append(distinct)
        self.nearest = distances.argmin(axis=1)  # of equal ones, the first
        self.distance = distances[np.arange(len(distances)), self.nearest]

    def totals(self, clusters: int) -> np.ndarray:
        """For each cluster, the sum of its vectors' components and their number."""
        sums = []
        for distinct, codes in zip(self.subvectors, self.codes, strict=True):
            uses = np.bincount(self.nearest * len(distinct) + codes, minlength=clusters * len(distinct))
            sums.append(uses.reshape(clusters, -1) @ distinct)
        return np.column_stack([*sums, np.bincount(self.nearest, minlength=clusters)])


def each_run(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[Run]]:
    return lambda batches: (Run(batch, row, centroids) for batch in batches for row in range(batch.num_rows))


def moved(runs: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: each the mean of its nearest vectors,
    rounded down; one without vectors stays."""
    assigned, clusters = each_run(centroids), len(centroids)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = sum((run.totals(clusters) for run in assigned(batches)), np.zeros((clusters, centroids.shape[1] + 1), np.int64))
        yield pa.RecordBatch.from_pydict({"place": np.arange(totals.size), "total": totals.ravel()})

    found = runs.mapInArrow(sums, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).collect()
    totals = np.zeros((clusters, centroids.shape[1] + 1), np.int64)
    for row in found:  # one for each number of a centroid
        totals.flat[row.place] = row.total
    count = totals[:, -1:]
    return np.where(count > 0, totals[:, :-1] // np.maximum(count, 1), centroids)


def clustered(vectors: DataFrame, components: int, clusters: int, rounds: int, seed: int) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256)
    of every vector (vec_id, vector of ``components`` integers).

    The first centroids are the vectors whose vec_ids have the smallest hashes
    with ``seed``. After ``rounds`` rounds of assigning all vectors to their
    nearest centroid and moving each centroid to its vectors' mean, they are
    assigned once more. ``distance`` is squared; inertia is its sum over the
    cluster and over all. All arithmetic is on 64-bit integers, so the result
    is exact and does not depend on how the vectors are dealt to tasks.

    The vectors are encoded once and stored. A round computes the distance of
    each distinct subvector to each centroid, and adds up those that a vector
    is made of; only the centroids pass through the driver. Repeated rows count
    as often as they occur, vectors without a vec_id are clustered but never
    first centroids unless too few others exist, and fewer vectors than
    clusters make as many clusters as there are vectors.
    """
    spark = vectors.sparkSession
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(order.asc_nulls_last(), "vec_id", "vector").limit(clusters).collect()
    runs = stored(encoded(vectors, components), "vector-runs")
    centroids = np.array([row.vector for row in first], np.int64).reshape(-1, components)
    for _ in range(rounds if first else 0):
        centroids = moved(runs, centroids)
    assigned = each_run(centroids)

    def assignments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in assigned(batches):
            yield pa.RecordBatch.from_arrays(
                [run.vec_ids, pa.array(run.nearest.astype(np.int32)), pa.array(run.distance)], names=["vec_id", "cluster", "distance"]
            )

    nearest = stored(runs.mapInArrow(assignments, "vec_id long, cluster int, distance long"), "vector-clusters")
    inertia = {row.cluster: row.inertia for row in nearest.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    described = [(cluster, total, sum(inertia.values()), digests[cluster]) for cluster, total in inertia.items()]
    of_cluster = spark.createDataFrame(described, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return nearest.join(F.broadcast(of_cluster), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
