"""Exact top-k inner products by the threshold algorithm.

Vectors are held in blocks. In each block every dimension has its list of values in
order. A query reads all lists from their better end to some depth and scores the vectors
it meets there. No vector below that depth can beat the sum of the query's
products with the values at that depth. As soon as the k-th best score is above this bound, the
rest of the block is left unread. The best of all blocks are then merged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PACKED = "ids binary, vectors binary, width int"
#: Groups that blocks of vectors are dealt to, to be searched in different tasks.
GROUPS = 16
#: Shares of a block that a query reads before it checks the bound again.
DEPTHS = (1 / 128, 1 / 16)


def _pack(rows: int):
    """Turns rows of (id, vector) into rows of up to `rows` vectors each; vectors of one width go together."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[list, list]] = {}

        def out(width: int) -> pa.RecordBatch:
            ids, vectors = held.pop(width)
            data = [np.array(ids, np.int64).tobytes()], [np.array(vectors, np.float64).tobytes()], [width]
            return pa.RecordBatch.from_arrays([pa.array(data[0]), pa.array(data[1]), pa.array(data[2], pa.int32())], ["ids", "vectors", "width"])

        for batch in batches:
            for key, vector in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids, vectors = held.setdefault(len(vector), ([], []))
                ids.append(key)
                vectors.append(vector)
                if len(ids) >= rows:
                    yield out(len(vector))
        for width in list(held):
            yield out(width)

    return pack


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        limit = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= limit)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))[:k]]


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple]:
    """(query id, ids, scores) of each query's k best vectors in one block, itself left out."""
    size = len(ids)
    order = np.argsort(vectors, axis=0, kind="stable")
    values = np.take_along_axis(vectors, order, axis=0)
    gains, losses = np.maximum(queries, 0), np.minimum(queries, 0)
    waiting = np.arange(len(query_ids))
    for share in DEPTHS:
        depth = int(size * share)
        if depth <= k or not len(waiting):
            continue
        # Best score a vector can have that stands below `depth` in all of a query's lists.
        bounds = gains[waiting] @ values[size - 1 - depth] + losses[waiting] @ values[depth]
        # A query whose bound exceeds the best score in the block cannot stop here; a look at the
        # vectors at the top of its heaviest dimensions tells without reading all lists.
        left = []
        for q, bound in zip(waiting, bounds):
            heavy = np.argsort(-np.abs(queries[q]))[:4]
            ends = [order[-depth:, d] if queries[q, d] > 0 else order[:depth, d] for d in heavy]
            probe = np.unique(np.concatenate(ends))
            if np.count_nonzero(vectors[probe] @ queries[q] > bound) <= k:
                left.append(q)
                continue
            up, down = queries[q] > 0, queries[q] < 0
            met = np.unique(np.concatenate((order[-depth:, up].ravel(), order[:depth, down].ravel())))
            met = met[ids[met] != query_ids[q]]
            scores = vectors[met] @ queries[q]
            best = _best(ids[met], scores, k)
            yield query_ids[q], ids[met][best], scores[best]
        waiting = np.array(left, int)
    for begin in range(0, len(waiting), 256):
        part = waiting[begin : begin + 256]
        for q, scores in zip(part, queries[part] @ vectors.T):
            other = np.flatnonzero(ids != query_ids[q])
            best = other[_best(ids[other], scores[other], k)]
            yield query_ids[q], ids[best], scores[best]


def _search(k: int):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                width = row["width"]
                query_ids, ids = (np.frombuffer(row[c], np.int64) for c in ("query_ids", "ids"))
                queries, vectors = (np.frombuffer(row[c]).reshape(-1, width) for c in ("queries", "vectors"))
                found = list(search_block(query_ids, queries, ids, vectors, k))
                counts = [len(i) for _, i, _ in found]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat([q for q, _, _ in found], counts).astype(np.int64)),
                        pa.array(np.concatenate([i for _, i, _ in found] or [ids[:0]])),
                        pa.array(np.concatenate([s for _, _, s in found] or [ids[:0]]).astype(np.int64)),
                    ],
                    ["query_id", "vec_id", "score"],
                )

    return search


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int = 20, scale: int = 64, block: int = 8192, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The k highest integer inner products of each query: query_id, rank (from 1), vec_id, score.

    Components become `floor(scale * x)`. A query never finds a row with its own id; ties go
    to the smaller id. Rows with a null id, a null or empty vector, or a null or non-finite
    component take no part, and only vectors of one length are compared. The query set meets all
    vectors block by block; each pair of blocks is one row, and no task holds more than one pair.
    """

    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
        return df.filter(F.col(key).isNotNull() & (F.size(vector) > 0) & finite).select(F.col(key).alias("id"), whole.alias("vector"))

    asked = usable(queries).mapInArrow(_pack(2048), _PACKED).withColumnsRenamed({"ids": "query_ids", "vectors": "queries", "width": "__width"})
    held = usable(vectors).mapInArrow(_pack(block), _PACKED)
    # Vectors mostly have one width, so blocks are dealt to groups, each of which gets all queries.
    held = held.withColumn("group", F.pmod(F.xxhash64("ids"), F.lit(GROUPS)))
    asked = asked.withColumn("__group", F.explode(F.sequence(F.lit(0), F.lit(GROUPS - 1))))
    pairs = held.join(asked, (F.col("width") == F.col("__width")) & (F.col("group") == F.col("__group"))).drop("__width", "group", "__group")
    found = pairs.mapInArrow(_search(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
