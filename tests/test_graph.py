"""Zone-graph operators: hand-checked results, laws, and plain-SQL oracles."""

from __future__ import annotations

import datetime
import pytest
from pyspark.sql import functions as F

from ridelens.jobs import graph as jobs
from ridelens.plans import graph as g
from ridelens.plans.statements import sql_statement
from tests import golden
from tests.conftest import assert_same_rows, data_dir, duck


@pytest.fixture(scope="module")
def small_graph(spark):
    return g.trip_graph(golden.trips(spark), golden.zones(spark))


def test_graph_needs_its_key_columns(spark):
    v = spark.createDataFrame([("1",)], "zone string")
    e = spark.createDataFrame([("1", "1")], "src string, dst string")
    with pytest.raises(ValueError, match="id"):
        g.Graph(v, e)
    with pytest.raises(ValueError, match="dst"):
        g.Graph(v.withColumnRenamed("zone", "id"), e.drop("dst"))


def test_edges_and_triplets(small_graph):
    assert small_graph.edges.count() == 9
    trip = g.triplets(small_graph)
    assert trip.count() == 7
    assert [f.name for f in trip.schema.fields] == ["src", "edge", "dst"]
    first = trip.where(F.col("edge.dst") == "3").first()
    assert first.src.Zone == "Alder" and first.dst.Borough == "Staten Island"
    assert g.triplets(small_graph, limit=3).count() == 3


def test_same_area_pairs(small_graph):
    rows = sorted(tuple(r) for r in g.same_area_pairs(small_graph).collect())
    assert rows == [
        ("1", "2", "Brooklyn", "Boro Zone"),
        ("2", "1", "Brooklyn", "Boro Zone"),
        ("2", "2", "Brooklyn", "Boro Zone"),
    ]
    assert g.same_area_pair_count(small_graph).first().pair_count == 3


def test_graph_summary(small_graph):
    row = g.graph_summary(small_graph).first().asDict()
    assert row == {
        "vertex_count": 6,
        "edge_count": 9,
        "dangling_edge_count": 2,
        "self_loop_count": 1,
        "isolated_vertex_count": 1,
        "duplicate_id_count": 0,
    }


def test_weighted_edges_and_degrees(small_graph):
    w = {(r.src, r.dst): (r.trips, r.out_share) for r in g.weighted_edges(small_graph).collect()}
    assert w[("1", "2")] == (2, 2 / 3)
    assert w[("1", "3")] == (1, 1 / 3)
    assert ("1", "99") not in w
    deg = {r.id: tuple(r)[1:] for r in g.zone_degrees(small_graph).collect()}
    assert deg["1"] == (3, 2, 2, 2)
    assert deg["2"] == (2, 3, 2, 2)
    assert deg["6"] == (0, 0, 0, 0)


# Ranks of the hand-written graph, worked out from the round rule by hand and
# with an independent recursive SQL statement.
EXPECTED_RANKS = {
    "1": 1.502349,
    "2": 2.013302,
    "3": 0.774916,
    "4": 0.975243,
    "5": 0.367095,
    "6": 0.367095,
}


def test_pagerank_small_graph(small_graph):
    ranks = {r.id: r.pagerank for r in g.pagerank(small_graph).collect()}
    assert {k: round(v, 6) for k, v in ranks.items()} == EXPECTED_RANKS
    assert sum(ranks.values()) == pytest.approx(6.0)
    top = [(r.id, round(r.pagerank, 6)) for r in g.top_ranked(g.pagerank(small_graph), k=2).collect()]
    assert top == [("2", 2.013302), ("1", 1.502349)]


def test_pagerank_per_group_is_each_group_alone(spark, small_graph):
    edges = golden.trips(spark).select(
        "business", F.col("pickup_location").alias("src"), F.col("dropoff_location").alias("dst")
    )
    graph = g.Graph(small_graph.vertices, edges)
    together = g.pagerank_per_group(graph, "business")
    for business in ("Uber", "Lyft", "Other"):
        alone = g.pagerank(g.Graph(small_graph.vertices, edges.where(F.col("business") == business)))
        got = {r.id: r.pagerank for r in together.where(F.col("business") == business).collect()}
        want = {r.id: r.pagerank for r in alone.collect()}
        assert got.keys() == want.keys()
        for k in want:
            assert got[k] == pytest.approx(want[k], rel=1e-12)
        assert sum(got.values()) == pytest.approx(6.0)


def test_rounds_count_does_not_change_ranks(small_graph):
    from ridelens.operators.pagerank import pagerank_rounds

    w = g.weighted_edges(small_graph)
    one, _ = pagerank_rounds(small_graph.vertices.select("id"), w, rounds_per_check=1)
    many, _ = pagerank_rounds(small_graph.vertices.select("id"), w, rounds_per_check=7)
    a = {r.id: r.pagerank for r in one.collect()}
    b = {r.id: r.pagerank for r in many.collect()}
    assert a == pytest.approx(b, rel=1e-12)


EXACT = [
    "trip_edges",
    "zone_vertices",
    "graph_summary",
    "same_area_pairs",
    "same_area_pair_count",
    "weighted_edges",
    "zone_degrees",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", EXACT)
def test_graph_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    actual = getattr(jobs, name)(spark, folder).toPandas()
    expected = duck(folder).execute(sql_statement(name)).df()
    assert_same_rows(actual, expected, rel=1e-12 if name == "weighted_edges" else 0.0)


def test_triplet_count_equals_enriched_trips(spark):
    from ridelens.jobs import reports

    folder = data_dir("sf0.01")
    assert jobs.triplets(spark, folder).count() == reports.enriched(spark, folder).count()


def test_rank_by_borough_sums_to_vertex_count(spark):
    rows = jobs.pagerank_by_borough(spark, data_dir("sf0.01")).collect()
    assert sum(r.rank_sum for r in rows) == pytest.approx(265)
    assert sum(r.zones for r in rows) == 265


def test_rank_by_month_equals_each_month_alone(spark):
    from ridelens.functions.parsing import epoch_text_to_date

    folder = data_dir("sf0.001")
    got = jobs.zone_rank_by_month(spark, folder).cache()
    months = sorted(r.month_start for r in got.select("month_start").distinct().collect())
    assert months[:12] == [datetime.date(2023, m, 1) for m in range(1, 13)]
    sums = {r.month_start: r.s for r in got.groupBy("month_start").agg(F.sum("pagerank").alias("s")).collect()}
    assert all(s == pytest.approx(265) for s in sums.values())
    trips = jobs.trip_records(spark, folder)
    march = trips.where(F.month(epoch_text_to_date("date")) == 3)
    alone = {r.id: r.pagerank for r in g.pagerank(g.trip_graph(march, jobs.zone_lookup(spark, folder))).collect()}
    mine = {r.id: r.pagerank for r in got.where("month_start = '2023-03-01'").collect()}
    assert mine == pytest.approx(alone, rel=1e-9)
    first = got.where("month_start = '2023-01-01'").select("previous_pagerank", "rank_change").distinct().collect()
    assert [tuple(r) for r in first] == [(None, None)]
    feb = {r.id: (r.pagerank, r.previous_pagerank, r.rank_change) for r in got.where("month_start = '2023-02-01'").collect()}
    jan = {r.id: r.pagerank for r in got.where("month_start = '2023-01-01'").collect()}
    for zone, (rank, prev, change) in feb.items():
        assert prev == jan[zone] and change == pytest.approx(rank - prev)


def test_ranks_per_group_have_no_bound_on_groups(spark):
    """1,500 made-up groups, one of which has only trips with unknown ends."""
    vertices = spark.createDataFrame([("1",), ("2",), ("3",)], "id string")
    edges = spark.range(1500).select(
        F.concat(F.lit("g"), "id").alias("business"),
        F.when(F.col("id") == 7, "x").otherwise("1").alias("src"),
        F.when(F.col("id") == 7, "y").otherwise("2").alias("dst"),
    )
    ranks = g.pagerank_per_group(g.Graph(vertices, edges), "business")
    assert ranks.count() == 4500
    assert ranks.where("business = 'g7'").count() == 3


def test_change_needs_the_period_before(spark):
    ranks = spark.createDataFrame([(1, "a", 1.0), (2, "a", 1.5), (4, "a", 2.0)], "month int, id string, pagerank double")
    got = {r.month: r.rank_change for r in g.rank_changes(ranks, "month").collect()}
    assert got == {1: None, 2: 0.5, 4: None}
