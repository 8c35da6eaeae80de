"""Communities of a trip graph: groups of zones within which trips tend to stay.

Vertices move between communities as long as that raises the modularity of the division. The
graph is first reduced to one weighted link for each pair of vertices, so the work follows the
number of zones and not of trips.

All vertices look for their best move at once. Moves made together can undo each other, so a
round first tries those of half of the vertices, and keeps them only if the division got better. If not,
it makes only moves that touch no common community: their gains add up exactly.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.plans.graph import Graph, edge_pairs
from ridelens.sources.storage import new_run_folder


def modularity(edges: DataFrame, division: DataFrame) -> float:
    """Sum over communities of the share of edges inside, less the share expected from their edge ends.

    `edges` has `src`, `dst` and `weight`, `division` has `id` and `community`.
    """
    of = lambda end: division.select(F.col("id").alias(end), F.col("community").alias(f"{end}_community"))
    placed = edges.join(of("src"), "src").join(of("dst"), "dst")
    ends = F.array(
        F.struct(F.col("src_community").alias("community"), F.col("weight").alias("starts"), F.lit(0.0).alias("ends"), F.when(F.col("src_community") == F.col("dst_community"), F.col("weight")).otherwise(0.0).alias("inside")),
        F.struct(F.col("dst_community").alias("community"), F.lit(0.0).alias("starts"), F.col("weight").alias("ends"), F.lit(0.0).alias("inside")),
    )
    sums = placed.select(F.explode(ends).alias("end")).groupBy("end.community").agg(*[F.sum(f"end.{c}").alias(c) for c in ("starts", "ends", "inside")])
    total, inside, expected = sums.agg(F.sum("starts"), F.sum("inside"), F.sum(F.col("starts") * F.col("ends"))).first()
    return inside / total - expected / total**2 if total else 0.0


def best_moves(links: DataFrame, degrees: DataFrame, division: DataFrame, total: float, least_gain: float, label: str) -> DataFrame:
    """Each vertex's move with the highest gain, if that is above `least_gain`: (id, home, target, gain).

    `links` has `id`, `other` and `weight`, the number of edges between two different vertices in both
    directions; `degrees` has `id`, `starts` and `ends`. A vertex may also leave for a community of its own, named `id` and `label`.
    """
    members = degrees.join(division, "id")
    sums = members.groupBy("community").agg(F.sum("starts").alias("all_starts"), F.sum("ends").alias("all_ends"))
    near = links.join(division.select(F.col("id").alias("other"), F.col("community").alias("target")), "other")
    near = near.groupBy("id", "target").agg(F.sum("weight").alias("weight"))
    home = members.withColumnRenamed("community", "home").join(sums.withColumnRenamed("community", "home"), "home")
    home = home.join(near.select("id", F.col("target").alias("home"), F.col("weight").alias("kept")), ["id", "home"], "left").fillna(0.0, ["kept"])
    home = home.withColumnsRenamed({"all_starts": "home_starts", "all_ends": "home_ends"})
    to = near.join(sums.withColumnRenamed("community", "target"), "target")
    alone = degrees.select(F.concat("id", F.lit(label)).alias("target"), "id", *[F.lit(0.0).alias(c) for c in ("weight", "all_starts", "all_ends")])
    moves = home.join(to.unionByName(alone), "id").where("target <> home")
    apart = F.expr("starts * (all_ends - home_ends + ends) + ends * (all_starts - home_starts + starts)")
    gain = (F.col("weight") - F.col("kept")) / total - apart / total**2
    moves = moves.withColumn("gain", gain).where(F.col("gain") > least_gain)
    best = moves.groupBy("id").agg(F.max(F.struct("gain", "target", "home")).alias("move"))
    return best.select("id", "move.home", "move.target", "move.gain")


def _independent(moves: DataFrame) -> DataFrame:
    """Moves that are the best one for both communities they touch."""
    ranked = F.struct("gain", "id")
    touched = moves.select(F.explode(F.array("home", "target")).alias("community"), ranked.alias("move"))
    first = touched.groupBy("community").agg(F.max("move").alias("move"))
    return moves.join(first.groupBy("move.id").count().where("count = 2").select("id"), "id", "left_semi")


def _moved(division: DataFrame, moves: DataFrame) -> DataFrame:
    return division.join(moves.select("id", "target"), "id", "left").select("id", F.coalesce("target", "community").alias("community"))


def find_communities(graph: Graph, least_gain: float = 1e-7, max_rounds: int = 1000) -> DataFrame:
    """Communities of all vertices: (id, community), named by their smallest id.

    No single vertex can move to another community, or to one of its own, and raise the modularity by more
    than `least_gain`. Parallel edges and loops count; edges with an unknown end do not. Vertices
    without edges stay alone.
    """
    spark, folder, written = graph.vertices.sparkSession, new_run_folder(graph.vertices.sparkSession, "communities"), count()

    def stored(df: DataFrame) -> DataFrame:
        """The same rows read from a file, so that Spark plans each round with their real size."""
        path = f"{folder}/{next(written)}"
        df.coalesce(1).write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    edges = stored(edge_pairs(graph).select("src", "dst", F.col("trips").cast("double").alias("weight")))
    ends = edges.select("src", F.col("weight").alias("starts"), F.lit(0.0).alias("ends")).union(edges.select("dst", F.lit(0.0), "weight"))
    degrees = ends.groupBy(F.col("src").alias("id")).agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    degrees = stored(degrees)
    both = edges.union(edges.select("dst", "src", "weight")).where("src <> dst")
    links = stored(both.groupBy(F.col("src").alias("id"), F.col("dst").alias("other")).agg(F.sum("weight").alias("weight")))
    total = edges.agg(F.sum("weight")).first()[0] or 0.0

    division = degrees.select("id", F.col("id").alias("community"))
    quality = modularity(edges, division)
    for turn in range(max_rounds):
        moves = best_moves(links, degrees, division, total, least_gain, f" {turn}")
        moves = stored(moves)
        if moves.isEmpty():
            break
        trial = stored(_moved(division, moves.where(F.xxhash64("id", F.lit(turn)) % 2 == 0)))
        reached = modularity(edges, trial)
        if reached <= quality + least_gain:
            trial = stored(_moved(division, _independent(moves)))
            reached = modularity(edges, trial)
        division, quality = trial, reached
    names = division.groupBy("community").agg(F.min("id").alias("name"))
    named = division.join(names, "community").select("id", "name")
    return graph.vertices.select("id").join(named, "id", "left").select("id", F.coalesce("name", "id").alias("community"))
