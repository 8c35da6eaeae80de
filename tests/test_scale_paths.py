"""The same answers without broadcasts, and with one key holding a large share of the rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from ridelens.operators.pagerank import pagerank_rounds
from ridelens.plans import graph as g
from ridelens.plans import reports
from ridelens.plans.enrich import enrich_trips
from ridelens.sources.tables import trip_records, zone_lookup
from tests.conftest import assert_same_rows, data_dir


def test_enrichment_without_broadcast_is_the_same(spark):
    folder = data_dir("odd")
    trips, zones = trip_records(spark, folder), zone_lookup(spark, folder)
    shuffled = enrich_trips(trips, zones, broadcast_zones=False)
    assert_same_rows(
        reports.monthly_business_summary(shuffled).toPandas(),
        reports.monthly_business_summary(enrich_trips(trips, zones)).toPandas(),
    )


def test_graph_without_broadcast_is_the_same(spark):
    folder = data_dir("sf0.001")
    graph = g.trip_graph(trip_records(spark, folder), zone_lookup(spark, folder))
    for op in (g.graph_summary, g.same_area_pairs, g.zone_degrees, g.weighted_edges):
        assert_same_rows(op(graph, small=False).toPandas(), op(graph, small=True).toPandas(), rel=1e-12)
    w = g.weighted_edges(graph, small=True)
    big, _ = pagerank_rounds(graph.vertices.select("id"), w, small_vertices=False)
    small, _ = pagerank_rounds(graph.vertices.select("id"), w, small_vertices=True)
    assert_same_rows(big.toPandas(), small.toPandas(), rel=1e-12)


@pytest.fixture(scope="module")
def hot_folder(spark, tmp_path_factory):
    """A copy of the smallest tables where one trip, from the busiest zone, is over a third of the rows."""
    folder = str(tmp_path_factory.mktemp("hot"))
    src = data_dir("sf0.001")
    trips = trip_records(spark, src)
    n = trips.count()
    hot = trips.where((F.col("pickup_location") == "161") & F.col("date").isNotNull()).limit(1)
    copies = hot.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.lit(n)))).drop("__copy")
    trips.unionByName(copies).write.parquet(os.path.join(folder, "trip_records.parquet"))
    zone_lookup(spark, src).write.parquet(os.path.join(folder, "zone_lookup.parquet"))
    return folder
