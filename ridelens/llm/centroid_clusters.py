"""Clustering whole-number vectors around centroids, with distances counted in bits.

A vector of 64 components is kept as bit planes: the lowest bit of all components in one
64-bit word, the next bits in another, and so on, with the sign in the last one. The inner product of two
vectors is then the sum over all pairs of their planes of the number of bits set in both, times the
planes' weights. It is exact, and so are the squared distances and sums built from it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.sources.storage import work_root

WIDTH = 64
#: Components are held within plus or minus this, so that no distance exceeds 64 bits.
LARGEST = (1 << 27) - 1


def bit_planes(vectors: np.ndarray, planes: int) -> np.ndarray:
    """The planes of some vectors of whole numbers in two's complement, as a (vectors, planes) array of words."""
    bits = np.stack([(vectors >> p & 1).astype(np.uint8) for p in range(planes)], axis=1)
    return np.packbits(bits, axis=2, bitorder="little").view("<u8")[:, :, 0]


def plane_weights(planes: int) -> np.ndarray:
    """What a bit of each plane counts; the last plane holds the signs."""
    weights = 1 << np.arange(planes, dtype=np.int64)
    weights[-1] *= -1
    return weights


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner product of each vector of `left` with each of `right`, both as bit planes."""
    out = np.zeros((len(left), len(right)), np.int64)
    for a, weight in zip(left.T, plane_weights(left.shape[1]).tolist()):
        for b, other in zip(right.T, plane_weights(right.shape[1]).tolist()):
            out += np.bitwise_count(a[:, None] & b[None, :]).astype(np.int64) * (weight * other)
    return out


def squared_norms(planes: np.ndarray) -> np.ndarray:
    weights = plane_weights(planes.shape[1])
    both = np.bitwise_count(planes[:, :, None] & planes[:, None, :]).astype(np.int64)
    return (both * np.outer(weights, weights)).sum(axis=(1, 2))


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector, the smaller one on ties, and the squared distance to it."""
    distances = squared_norms(centroids)[None, :] - 2 * inner_products(vectors, centroids)
    chosen = distances.argmin(axis=1)
    return chosen, distances[np.arange(len(vectors)), chosen] + squared_norms(vectors)


def component_sums(planes: np.ndarray) -> np.ndarray:
    """Sum of some vectors, component by component."""
    bits = np.unpackbits(np.ascontiguousarray(planes)[:, :, None].view(np.uint8), axis=2, bitorder="little")
    return plane_weights(planes.shape[1]) @ bits.sum(axis=0, dtype=np.int64)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _pack(planes: int, scale: int):
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = np.floor(_matrix(batch.column(1), WIDTH).astype(float) * scale)
            packed = bit_planes(np.clip(whole, -LARGEST - 1, LARGEST).astype(np.int64), planes).astype("<u8").view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.FixedSizeListArray.from_arrays(pa.array(packed.ravel()), planes).cast(pa.list_(pa.int64()))], ["id", "planes"])

    return pack


def _add_up(centroids: np.ndarray, planes: int):
    """Number and sum of the vectors of each cluster in one partition."""

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros((len(centroids), WIDTH), np.int64)
        for batch in batches:
            vectors = _matrix(batch.column(0), planes).view(np.uint64)
            chosen, _ = nearest(vectors, centroids)
            for cluster in np.unique(chosen):
                members = vectors[chosen == cluster]
                counts[cluster] += len(members)
                sums[cluster] += component_sums(members)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used.astype(np.int32)), pa.array(counts[used]), pa.array(sums[used].tolist(), pa.list_(pa.int64()))], ["cluster", "size", "sums"]
        )

    return add_up


def _assign(centroids: np.ndarray, planes: int):
    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen, distances = nearest(_matrix(batch.column(1), planes).view(np.uint64), centroids)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(chosen.astype(np.int32)), pa.array(distances)], ["id", "cluster", "distance"])

    return assign


def cluster_vectors(
    vectors: DataFrame, clusters: int = 16, rounds: int = 3, scale: int = 64, seed: int = 1, key: str = "vec_id", vector: str = "embedding"
) -> tuple[DataFrame, DataFrame]:
    """Clusters of vectors around centroids: (vec_id, cluster, distance) for each vector, and the centroids.

    Components become `floor(scale * x)`. The first centroids are the `clusters` vectors with the smallest
    SHA-256 of `seed:id`. Each round assigns every vector to its nearest centroid (squared
    distance, ties to the smaller number) and moves each centroid to the floor of its vectors' mean; one
    without vectors stays. The vectors are then assigned once more. The centroids come as (cluster,
    centroid, inertia), `inertia` being the sum of the distances, null for an empty cluster.

    Rows whose vector is null, does not have 64 components or holds null or non-finite ones take no part.
    Repeated rows count as often as they occur. Rows without an id are clustered but start no cluster
    unless there are too few others. Only one sum for each cluster and task moves between executors.
    """
    work_root(vectors.sparkSession)
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    kept = vectors.filter((F.size(vector) == WIDTH) & finite).select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    low, high = kept.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    reach = min(LARGEST, int(max(abs(low or 0.0), abs(high or 0.0)) * scale) + 1)
    planes = reach.bit_length() + 1
    packed = kept.mapInArrow(_pack(planes, scale), "id long, planes array<long>").checkpoint()

    first = packed.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256).asc_nulls_last(), "planes").limit(clusters)
    words = np.array([r["planes"] for r in first.collect()], np.int64).reshape(-1, planes).view(np.uint64)
    # A vector is the sum of itself alone.
    centroids = np.array([component_sums(w[None, :]) for w in words], np.int64).reshape(-1, WIDTH)
    for _ in range(rounds if len(centroids) else 0):
        sums = packed.select("planes").mapInArrow(_add_up(bit_planes(centroids, planes), planes), "cluster int, size long, sums array<long>")
        total = sums.groupBy("cluster").agg(F.sum("size").alias("size"), F.array(*[F.sum(F.col("sums")[i]) for i in range(WIDTH)]).alias("sums"))
        for row in total.collect():
            centroids[row["cluster"]] = [s // row["size"] for s in row["sums"]]

    assigned = packed.mapInArrow(_assign(bit_planes(centroids, planes), planes), "id long, cluster int, distance long")
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    found = [(i, c, inertia.get(i)) for i, c in enumerate(centroids.tolist())]
    return assigned.withColumnRenamed("id", key), vectors.sparkSession.createDataFrame(found, "cluster int, centroid array<long>, inertia long")
