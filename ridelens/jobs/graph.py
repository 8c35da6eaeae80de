"""Zone-graph jobs: read a data folder, build the trip graph, run one operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.functions.parsing import epoch_text_to_date
from ridelens.plans import graph as g
from ridelens.plans.communities import find_communities
from ridelens.sources.storage import new_run_folder
from ridelens.sources.tables import trip_records, zone_lookup


def build_graph(spark: SparkSession, data_dir: str) -> g.Graph:
    """Vertices are zones, one edge per trip row."""
    return g.trip_graph(trip_records(spark, data_dir), zone_lookup(spark, data_dir))


def trip_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.trip_edges(trip_records(spark, data_dir))


def zone_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.zone_vertices(zone_lookup(spark, data_dir))


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.graph_summary(build_graph(spark, data_dir))


def triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.triplets(build_graph(spark, data_dir))


def same_area_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.same_area_pairs(build_graph(spark, data_dir))


def same_area_pair_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.same_area_pair_count(build_graph(spark, data_dir))


def weighted_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.weighted_edges(build_graph(spark, data_dir))


def zone_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.zone_degrees(build_graph(spark, data_dir))


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.pagerank(build_graph(spark, data_dir))


def top_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.top_ranked(g.pagerank(build_graph(spark, data_dir)))


def pagerank_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.rank_by_attribute(g.pagerank(build_graph(spark, data_dir)), "Borough")


def pagerank_per_business(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = trip_records(spark, data_dir)
    edges = trips.select(
        "business", F.col("pickup_location").alias("src"), F.col("dropoff_location").alias("dst")
    )
    graph = g.Graph(g.zone_vertices(zone_lookup(spark, data_dir)), edges)
    return g.pagerank_per_group(graph, "business")


def zone_rank_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone PageRank on each calendar month's trips (UTC trip date), with the change from the month before.

    All months are ranked in the same rounds over all zones; trips without a
    readable date belong to no month.
    """
    trips = trip_records(spark, data_dir)
    date = epoch_text_to_date("date")
    edges = trips.select(
        (F.year(date) * 12 + F.month(date) - 1).alias("months"),
        F.col("pickup_location").alias("src"),
        F.col("dropoff_location").alias("dst"),
    )
    graph = g.Graph(g.zone_vertices(zone_lookup(spark, data_dir)), edges)
    changes = g.rank_changes(g.pagerank_per_group(graph, "months"), "months")
    start = F.make_date(F.floor(F.col("months") / 12).cast("int"), F.col("months") % 12 + 1, F.lit(1))
    return changes.select(start.alias("month_start"), *[c for c in changes.columns if c != "months"])


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Districts within which trips tend to stay: the community of each zone."""
    return find_communities(build_graph(spark, data_dir))


def zone_graph_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The graph job: build the graph, keep ten triplets and the same-area pairs, rank zones.

    Side outputs are written as Parquet under `output_dir` (a new folder in
    the shared working folder when not given); the top five zones are returned.
    """
    out = output_dir or new_run_folder(spark, "zone_graph_report")
    graph = build_graph(spark, data_dir)
    small = graph.small_vertices()
    flat = g.triplets(graph, limit=10, small=small).select("src.*", "edge.*", "dst.*")
    names = [f"src_{c}" for c in graph.vertices.columns]
    names += [f"edge_{c}" for c in graph.edges.columns]
    names += [f"dst_{c}" for c in graph.vertices.columns]
    flat.toDF(*names).write.mode("errorifexists").parquet(f"{out}/triplet_sample")
    g.same_area_pairs(graph, small=small).write.mode("errorifexists").parquet(f"{out}/same_area_pairs")
    ranks = g.pagerank(graph, small=small)
    return g.top_ranked(ranks)
