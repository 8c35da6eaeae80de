"""Trips as a directed multigraph between zones.

Vertices are zones (`id` is the zone key) and every trip is one edge from its
pickup key to its dropoff key, so parallel edges and self-loops are kept. An
edge end matches a vertex only when its text equals the vertex id exactly.

The zone set is small and fixed while the edge set grows with the trips, so
every operator first shrinks the edges with a map-side-combined aggregation
(distinct pairs or weighted pairs) and only then touches the vertices; a hot
pickup zone is reduced before anything is shuffled. Vertex tables are only
broadcast after their size has been checked.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.operators.lookup import DEFAULT_BROADCAST_ROWS, fits_broadcast
from ridelens.operators.measures import count_rows, count_where
from ridelens.operators.pagerank import pagerank_rounds
from ridelens.operators.ranking import top_k


@dataclass(frozen=True)
class Graph:
    """A property graph held as two DataFrames.

    `vertices` needs an `id` column and `edges` needs `src` and `dst`; other
    columns are attributes. Nothing else (keys, uniqueness) is enforced.
    """

    vertices: DataFrame
    edges: DataFrame

    def __post_init__(self):
        missing = [c for c in ("id",) if c not in self.vertices.columns]
        missing += [c for c in ("src", "dst") if c not in self.edges.columns]
        if missing:
            raise ValueError(f"graph is missing column(s): {', '.join(missing)}")

    def small_vertices(self, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
        """True when the vertex table is small enough to broadcast."""
        return fits_broadcast(self.vertices, max_rows)


def trip_edges(trips: DataFrame) -> DataFrame:
    """One edge per trip row, `src` = pickup key and `dst` = dropoff key, text unchanged."""
    return trips.select(F.col("pickup_location").alias("src"), F.col("dropoff_location").alias("dst"))


def zone_vertices(zones: DataFrame) -> DataFrame:
    """Zones as vertices: `LocationID` renamed to `id`."""
    return zones.withColumnRenamed("LocationID", "id")


def trip_graph(trips: DataFrame, zones: DataFrame) -> Graph:
    return Graph(zone_vertices(zones), trip_edges(trips))


def _maybe_broadcast(df: DataFrame, small: bool) -> DataFrame:
    return F.broadcast(df) if small else df


def _vertex_ids(graph: Graph, small: bool) -> DataFrame:
    return _maybe_broadcast(graph.vertices.select("id").distinct(), small)


def matched_edges(
    graph: Graph, group_cols: Sequence[str] = (), small: bool | None = None, extra: Sequence[str] = ()
) -> DataFrame:
    """Edges whose both ends equal a vertex id (NULL never matches), with `group_cols` and `extra` columns."""
    small = graph.small_vertices() if small is None else small
    ids = _vertex_ids(graph, small)
    cols = [*group_cols, "src", "dst", *extra]
    e = graph.edges.select(*cols)
    e = e.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
    return e.join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi").select(*cols)


def edge_pairs(
    graph: Graph, group_cols: Sequence[str] = (), small: bool | None = None, weight: str | None = None
) -> DataFrame:
    """Distinct (src, dst) among matched edges, with `trips`, the parallel edge count.

    With `weight`, each edge row stands for that many edges (edges already
    counted per pair), and `trips` sums it.
    """
    e = matched_edges(graph, group_cols, small, [weight] if weight else [])
    total = F.sum(weight).cast("bigint") if weight else count_rows()
    return e.groupBy(*group_cols, "src", "dst").agg(total.alias("trips"))


def weighted_edges(
    graph: Graph, group_cols: Sequence[str] = (), small: bool | None = None, weight: str | None = None
) -> DataFrame:
    """One edge per distinct (src, dst) among matched edges.

    `trips` counts the parallel edges; `out_share` is `trips` over all matched
    edges leaving `src`. The heavy step is one partially aggregated count; the
    share is a window over the few resulting pairs.
    """
    pairs = edge_pairs(graph, group_cols, small, weight)
    out_total = F.sum("trips").over(Window.partitionBy(*group_cols, "src"))
    return pairs.withColumn("out_share", F.col("trips") / out_total)


def triplets(graph: Graph, limit: int | None = None, small: bool | None = None) -> DataFrame:
    """Each edge whose ends both match, as structs `src`, `edge` and `dst`.

    Repeated edges stay repeated. `limit` returns any that many, as a quick look.
    """
    small = graph.small_vertices() if small is None else small
    v = graph.vertices
    fields = [F.col(c) for c in v.columns]
    s = _maybe_broadcast(v.select(F.col("id").alias("__s"), F.struct(*fields).alias("src")), small)
    d = _maybe_broadcast(v.select(F.col("id").alias("__d"), F.struct(*fields).alias("dst")), small)
    edge_fields = [F.col(c) for c in graph.edges.columns]
    e = graph.edges.select(
        F.col("src").alias("__es"), F.col("dst").alias("__ed"), F.struct(*edge_fields).alias("edge")
    )
    out = (
        e.join(s, F.col("__es") == F.col("__s"))
        .join(d, F.col("__ed") == F.col("__d"))
        .select("src", "edge", "dst")
    )
    return out.limit(limit) if limit is not None else out


def same_area_pairs(
    graph: Graph, attrs: Sequence[str] = ("Borough", "service_zone"), small: bool | None = None
) -> DataFrame:
    """Distinct directed pairs joined by an edge whose two vertices agree on `attrs`.

    Self-loops count; NULL attributes never agree. Edges are reduced to
    distinct pairs first, so the vertex joins see at most one row per pair.
    """
    small = graph.small_vertices() if small is None else small
    pairs = graph.edges.select("src", "dst").distinct()
    s = _maybe_broadcast(
        graph.vertices.select(F.col("id").alias("src"), *[F.col(a).alias(f"s_{a}") for a in attrs]), small
    )
    d = _maybe_broadcast(
        graph.vertices.select(F.col("id").alias("dst"), *[F.col(a).alias(f"d_{a}") for a in attrs]), small
    )
    joined = pairs.join(s, "src").join(d, "dst")
    same = F.lit(True)
    for a in attrs:
        same = same & (F.col(f"s_{a}") == F.col(f"d_{a}"))
    return joined.where(same).select(
        F.col("src").alias("src_id"), F.col("dst").alias("dst_id"), *[F.col(f"s_{a}").alias(a) for a in attrs]
    )


def same_area_pair_count(graph: Graph, attrs: Sequence[str] = ("Borough", "service_zone")) -> DataFrame:
    """One row: `pair_count`, the number of same-area pairs."""
    return same_area_pairs(graph, attrs).agg(count_rows().alias("pair_count"))


def zone_degrees(graph: Graph, small: bool | None = None) -> DataFrame:
    """Out and in degrees of every vertex, as edge counts and as distinct neighbours.

    Isolated vertices get zeros. A self-loop counts on both sides.
    """
    pairs = edge_pairs(graph, small=small)
    out = pairs.groupBy(F.col("src").alias("id")).agg(
        F.sum("trips").alias("out_trips"), count_rows().alias("out_zones")
    )
    inn = pairs.groupBy(F.col("dst").alias("id")).agg(
        F.sum("trips").alias("in_trips"), count_rows().alias("in_zones")
    )
    zero = F.lit(0).cast("bigint")
    return (
        graph.vertices.select("id")
        .join(out, "id", "left")
        .join(inn, "id", "left")
        .select(
            "id",
            F.coalesce("out_trips", zero).alias("out_trips"),
            F.coalesce("in_trips", zero).alias("in_trips"),
            F.coalesce("out_zones", zero).alias("out_zones"),
            F.coalesce("in_zones", zero).alias("in_zones"),
        )
    )


def graph_summary(graph: Graph, small: bool | None = None) -> DataFrame:
    """One row of sizes and faults: a check of the graph before it is used.

    `dangling_edge_count` counts edges with an end matching no vertex,
    `self_loop_count` matched edges from a vertex to itself,
    `isolated_vertex_count` vertices no matched edge touches, and
    `duplicate_id_count` ids held by more than one vertex.

    The edges are read once and reduced to distinct (src, dst) pairs with
    their counts; both the edge figures and the touched vertices come from
    that one (reused) aggregate.
    """
    small = graph.small_vertices() if small is None else small
    ids = _vertex_ids(graph, small)
    pairs = graph.edges.groupBy("src", "dst").agg(count_rows().alias("n"))
    flagged = (
        pairs.join(ids.select(F.col("id").alias("src"), F.lit(True).alias("src_ok")), "src", "left")
        .join(ids.select(F.col("id").alias("dst"), F.lit(True).alias("dst_ok")), "dst", "left")
    )
    matched = F.coalesce(F.col("src_ok") & F.col("dst_ok"), F.lit(False))
    edge_stats = flagged.agg(
        F.sum("n").alias("edge_count"),
        F.sum(F.when(~matched, F.col("n")).otherwise(0)).alias("dangling_edge_count"),
        F.sum(F.when(matched & (F.col("src") == F.col("dst")), F.col("n")).otherwise(0)).alias(
            "self_loop_count"
        ),
    )
    ends = flagged.where(matched)
    touched = (
        ends.select(F.col("src").alias("id"))
        .union(ends.select(F.col("dst").alias("id")))
        .distinct()
        .withColumn("touched", F.lit(True))
    )
    per_id = graph.vertices.select("id").join(_maybe_broadcast(touched, small), "id", "left").groupBy("id").agg(
        count_rows().alias("copies"), F.max("touched").alias("touched")
    )
    vertex_stats = per_id.agg(
        F.sum("copies").alias("vertex_count"),
        F.sum(F.when(F.col("touched").isNull(), F.col("copies")).otherwise(0)).alias("isolated_vertex_count"),
        count_where(F.col("copies") > 1).alias("duplicate_id_count"),
    )
    # Both sides are single aggregate rows; they are put side by side on a constant key.
    one = F.lit(1)
    zero = F.lit(0).cast("bigint")
    return edge_stats.withColumn("__k", one).join(vertex_stats.withColumn("__k", one), "__k").select(
        F.coalesce(F.col("vertex_count").cast("bigint"), zero).alias("vertex_count"),
        F.coalesce(F.col("edge_count").cast("bigint"), zero).alias("edge_count"),
        F.coalesce(F.col("dangling_edge_count").cast("bigint"), zero).alias("dangling_edge_count"),
        F.coalesce(F.col("self_loop_count").cast("bigint"), zero).alias("self_loop_count"),
        F.coalesce(F.col("isolated_vertex_count").cast("bigint"), zero).alias("isolated_vertex_count"),
        "duplicate_id_count",
    )


def top_ranked(ranks: DataFrame, k: int = 5) -> DataFrame:
    """The `k` vertices with the highest rank (ties by id), as `id` and `pagerank`."""
    return top_k(ranks.select("id", "pagerank"), [F.col("pagerank").desc(), F.col("id").asc()], k)


def rank_by_attribute(ranks: DataFrame, attr: str = "Borough") -> DataFrame:
    """Vertices, rank total and mean rank per value of `attr`."""
    return ranks.groupBy(attr).agg(
        count_rows().alias("zones"),
        F.sum("pagerank").alias("rank_sum"),
        (F.sum("pagerank") / count_rows()).alias("rank_mean"),
    )


def pagerank(
    graph: Graph,
    reset_probability: float = 0.17,
    tol: float = 0.01,
    max_rounds: int = 1000,
    small: bool | None = None,
) -> DataFrame:
    """Every vertex with its attributes and `pagerank`; ranks sum to the vertex count.

    Edges with an end matching no vertex are left out; isolated vertices keep
    their starting rank. See `ridelens.operators.pagerank` for the rounds.
    """
    small = graph.small_vertices() if small is None else small
    ranks, _ = pagerank_rounds(
        graph.vertices.select("id"),
        weighted_edges(graph, small=small),
        reset_probability,
        tol,
        max_rounds=max_rounds,
        small_vertices=small,
    )
    return graph.vertices.join(ranks, "id").select(*graph.vertices.columns, "pagerank")


def pagerank_per_group(
    graph: Graph,
    column: str,
    reset_probability: float = 0.17,
    tol: float = 0.01,
    max_rounds: int = 1000,
    small: bool | None = None,
    weight: str | None = None,
) -> DataFrame:
    """PageRank of each group's own edges (edges with a non-NULL `column`), over all vertices.

    All groups are ranked in the same rounds. Returns `column`, `id`, `pagerank`;
    within each group the ranks sum to the vertex count.
    """
    edges = graph.edges.where(F.col(column).isNotNull())
    grouped = Graph(graph.vertices, edges)
    small = graph.small_vertices() if small is None else small
    # A group with trips ranks every vertex, so each distinct value meets the whole vertex table.
    ids = graph.vertices.select("id")
    vertex_keys = edges.select(column).distinct().crossJoin(F.broadcast(ids) if small else ids)
    # The per-vertex tables hold one row per (group, vertex).
    small_state = small and fits_broadcast(vertex_keys)
    ranks, _ = pagerank_rounds(
        vertex_keys,
        weighted_edges(grouped, [column], small=small, weight=weight),
        reset_probability,
        tol,
        group_cols=[column],
        max_rounds=max_rounds,
        small_vertices=small_state,
    )
    return ranks


def rank_changes(ranks: DataFrame, period: str) -> DataFrame:
    """Per vertex and period: its rank, its rank in the period before, and the change.

    `ranks` has `period` (whole numbers), `id` and `pagerank`. Where the period
    before was not ranked there is no previous rank and no change.
    """
    w = Window.partitionBy("id").orderBy(F.col(period).asc())
    previous = F.when(F.lag(period).over(w) == F.col(period) - 1, F.lag("pagerank").over(w))
    return ranks.select(
        period, "id", "pagerank", previous.alias("previous_pagerank"),
        (F.col("pagerank") - previous).alias("rank_change"),
    )
