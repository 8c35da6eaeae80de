"""Communities, travel times and stored figures, against plain computations on rows made up for the tests."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ridelens.jobs import graph as graph_jobs
from ridelens.jobs import reports as jobs
from ridelens.plans import monthly_figures
from ridelens.plans.communities import find_communities
from ridelens.plans.graph import Graph
from ridelens.plans.monthly_figures import counted_files, refresh_monthly_figures
from ridelens.plans.statements import sql_statement
from ridelens.plans.travel import zone_travel_times
from ridelens.sources.tables import trip_records, zone_lookup
from tests.conftest import assert_same_rows, data_dir, duck


def plain_modularity(edges: Counter, community: dict) -> float:
    total = sum(edges.values())
    inside, starts, ends = Counter(), Counter(), Counter()
    for (a, b), n in edges.items():
        starts[community[a]] += n
        ends[community[b]] += n
        if community[a] == community[b]:
            inside[community[a]] += n
    return sum(inside[c] / total - starts[c] * ends[c] / total**2 for c in set(community.values()))


def check_division(edges: Counter, community: dict) -> None:
    """No single move raises the modularity, and it is not below that of single vertices."""
    best = plain_modularity(edges, community)
    assert best >= plain_modularity(edges, {v: v for v in community})
    for vertex in community:
        for target in {*community.values(), "alone"}:
            assert plain_modularity(edges, community | {vertex: target}) <= best + 1e-6
    for vertex, name in community.items():
        assert name == min(v for v, c in community.items() if c == name)


def test_no_single_move_improves_the_communities(spark):
    rng = random.Random(2)
    ids = [str(i) for i in range(26)]
    pairs = []
    for _ in range(900):
        a = rng.randrange(24)
        near = a // 6 * 6 + rng.randrange(6)
        pairs.append((ids[a], ids[near if rng.random() < 0.7 else rng.randrange(24)]))
    pairs += [("0", "0")] * 40 + [("1", "unknown"), (None, "2")]
    graph = Graph(spark.createDataFrame([(i,) for i in ids], "id string"), spark.createDataFrame(pairs, "src string, dst string"))
    got = {r["id"]: r["community"] for r in find_communities(graph).collect()}
    edges = Counter(p for p in pairs if p[0] in ids and p[1] in ids)
    check_division(edges, got)
    assert set(got) == set(ids) and got["24"] == "24" and len(set(got.values())) == 6
    empty = Graph(graph.vertices, graph.edges.limit(0))
    assert all(r["id"] == r["community"] for r in find_communities(empty).collect())


def test_zone_communities_of_real_tables(spark):
    folder = data_dir("sf0.001")
    got = {r["id"]: r["community"] for r in graph_jobs.zone_communities(spark, folder).collect()}
    edges = Counter((r["pickup_location"], r["dropoff_location"]) for r in trip_records(spark, folder).collect())
    edges = Counter({k: n for k, n in edges.items() if k[0] in got and k[1] in got})
    assert len(got) == 265 and 1 < len(set(got.values())) < 265
    best = plain_modularity(edges, got)
    assert best > plain_modularity(edges, {v: v for v in got})
    for vertex in random.Random(1).sample(sorted(got), 12):
        assert all(plain_modularity(edges, got | {vertex: t}) <= best + 1e-6 for t in {*got.values(), "alone"})


def test_travel_times_equal_a_search_over_all_routes(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(60):
        a, b = rng.choice([(rng.randrange(9), rng.randrange(9)), (20 + rng.randrange(3), 20 + rng.randrange(3))])
        rows.append((str(a), str(b), rng.choice([str(rng.randrange(1, 900)), str(rng.randrange(1, 900)), "0", "-5", "oops", None])))
    got = {(r[0], r[1]): (r[2], r[3]) for r in zone_travel_times(spark.createDataFrame(rows, "pickup_location string, dropoff_location string, total_ride_time string")).collect()}
    rides = defaultdict(list)
    for a, b, ride in rows:
        if a != b and ride and ride.isdigit() and int(ride) > 0:
            rides[min(a, b), max(a, b)].append(int(ride))
    direct = {k: sum(v) / len(v) for k, v in rides.items()} | {k[::-1]: sum(v) / len(v) for k, v in rides.items()}
    fastest = dict(direct)
    zones = sorted({z for k in direct for z in k})
    for c, a, b in itertools.product(zones, zones, zones):
        if a != b and (a, c) in fastest and (c, b) in fastest:
            fastest[a, b] = min(fastest.get((a, b), float("inf")), fastest[a, c] + fastest[c, b])
    assert set(got) == set(fastest) and any(k not in direct for k in fastest)
    for pair, (one, other) in got.items():
        assert one == (pytest.approx(direct[pair]) if pair in direct else None) and other == pytest.approx(fastest[pair])
        assert got[pair] == got[pair[::-1]]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_figures_do_not_depend_on_how_files_arrive(spark, scratch_dir, monkeypatch, scale):
    folder = data_dir(scale)
    trips, zones = trip_records(spark, folder), zone_lookup(spark, folder)
    expected = duck(folder).execute(sql_statement("monthly_figures_refresh")).df()
    assert_same_rows(jobs.monthly_figures_refresh(spark, folder).toPandas(), expected)

    files = sorted(r[0] for r in trips.select("source_file").distinct().collect())
    state = f"{scratch_dir}/figures"
    assert refresh_monthly_figures(trips.limit(0), zones, state).count() == 0
    refresh_monthly_figures(trips.where(F.col("source_file") <= files[2]), zones, state)
    seen = []
    parts = monthly_figures._parts
    monkeypatch.setattr(monthly_figures, "_parts", lambda new, z: seen.append({r[0] for r in new.select("source_file").distinct().collect()}) or parts(new, z))
    # A run that stops after counting: the next one stores the table.
    write = monthly_figures.write_batch
    monkeypatch.setattr(monthly_figures, "write_batch", lambda df, to, n: write(df, to, n) if to.endswith("parts") else 1 / 0)
    with pytest.raises(ZeroDivisionError):
        refresh_monthly_figures(trips, zones, state)
    monkeypatch.setattr(monthly_figures, "write_batch", write)
    for _ in range(2):
        assert_same_rows(refresh_monthly_figures(trips, zones, state).toPandas(), expected)
    assert seen == [set(files[3:])]
    assert {r[0] for r in counted_files(spark, state).collect()} == set(files)
