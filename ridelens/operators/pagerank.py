"""PageRank with a tolerance, as a loop of DataFrame joins and aggregations.

This is the tolerance-driven variant used by graph libraries: each vertex
forwards only its latest change, and only while that change exceeds `tol`.
With reset probability `a`:

1. Every vertex starts at `rank = delta = a`.
2. Each round, `delta'(v) = (1 - a) * sum(delta(u) * w(u, v))` over the
   sources `u` with `delta(u) > tol`; a vertex that receives nothing gets 0.
   `rank(v) += delta'(v)`.
3. Stop after the first round in which no vertex has `delta > tol`.
4. Scale the ranks by one factor so that they sum to the vertex count.

`w(u, v)` is the share of `u`'s outgoing edges that go to `v`, so parallel
edges weigh in by count. Several independent graphs can be ranked at once by
naming their key columns in `group_cols`; each then stops on its own, since a
graph without senders receives nothing more.

Each round joins the current senders to the weighted edges and sums per
destination. Rounds run in small batches; after each batch the vertex state
is cut from its lineage with `checkpoint()` (to the session's shared
checkpoint folder), so the plan stays short and a lost executor costs at most
one batch. Only the stop signal (is there any sender left) reaches the
driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.sources.storage import work_root

GRAPH_KEY = "__graph"


def pagerank_rounds(
    vertex_keys: DataFrame,
    weighted: DataFrame,
    reset_probability: float = 0.17,
    tol: float = 0.01,
    group_cols: Sequence[str] = (),
    max_rounds: int = 1000,
    small_vertices: bool = False,
    rounds_per_check: int = 2,
) -> tuple[DataFrame, int]:
    """Scaled ranks and the number of rounds run (a multiple of `rounds_per_check`).

    `vertex_keys` has `group_cols` and `id`; `weighted` has `group_cols`,
    `src`, `dst` and `out_share`. Returns `group_cols`, `id`, `pagerank`.
    `small_vertices` says the vertex table has been checked to fit a
    broadcast; the per-vertex tables of each round (senders, received
    amounts) are then broadcast instead of shuffled. Raises if the ranks have
    not settled after `max_rounds` rounds.
    """
    a = float(reset_probability)
    keys = list(group_cols)
    if not keys:
        vertex_keys = vertex_keys.withColumn(GRAPH_KEY, F.lit(0))
        weighted = weighted.withColumn(GRAPH_KEY, F.lit(0))
        keys = [GRAPH_KEY]

    def vertex_sized(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if small_vertices else df

    def one_round(state: DataFrame) -> DataFrame:
        # New amounts and the old state meet in one aggregation per vertex, so
        # a round costs one shuffle; vertices that receive nothing keep their
        # row with a zero amount.
        senders = state.where(F.col("delta") > F.lit(tol)).select(
            *keys, F.col("id").alias("src"), "delta"
        )
        sent = edges.join(vertex_sized(senders), [*keys, "src"]).select(
            *keys,
            F.col("dst").alias("id"),
            F.lit(0.0).alias("rank"),
            (F.col("delta") * F.col("out_share")).alias("amount"),
        )
        kept = state.select(*keys, "id", "rank", F.lit(0.0).alias("amount"))
        summed = kept.unionByName(sent).groupBy(*keys, "id").agg(
            F.sum("rank").alias("rank"), F.sum("amount").alias("amount")
        )
        got = F.lit(1.0 - a) * F.col("amount")
        return summed.select(*keys, "id", (F.col("rank") + got).alias("rank"), got.alias("delta"))

    work_root(weighted.sparkSession)
    edges = weighted.select(*keys, "src", "dst", "out_share").checkpoint()
    state = vertex_keys.select(*keys, "id", F.lit(a).alias("rank"), F.lit(a).alias("delta"))
    state = state.checkpoint()
    rounds = 0
    sending = a > tol
    while sending:
        if rounds >= max_rounds:
            raise RuntimeError(f"PageRank did not settle within {max_rounds} rounds")
        # Rounds run in batches between stop checks. A round after the last
        # sender has stopped sends nothing and changes nothing, so running a
        # few extra rounds gives exactly the same ranks.
        for _ in range(rounds_per_check):
            state = one_round(state)
        rounds += rounds_per_check
        state = state.checkpoint()
        sending = not state.where(F.col("delta") > F.lit(tol)).isEmpty()

    totals = state.groupBy(*keys).agg(F.sum("rank").alias("__total"), F.count(F.lit(1)).alias("__n"))
    ranks = state.join(totals, keys).select(
        *keys, "id", (F.col("rank") * F.col("__n") / F.col("__total")).alias("pagerank")
    )
    if GRAPH_KEY in keys:
        ranks = ranks.drop(GRAPH_KEY)
    return ranks, rounds
