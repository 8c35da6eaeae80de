"""Learned quality scores and clusters of vectors, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from ridelens.llm.centroid_clusters import bit_planes, cluster_vectors, component_sums, inner_products, nearest, squared_norms
from ridelens.llm.quality_classifier import N_STATISTICS, FourierFeatures, document_statistics, learn_quality, score_quality


def made_up_document(rng: random.Random, good: bool) -> str:
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(30, 120))]
    if good:
        return " ".join(w + "." if i % 9 == 8 else w for i, w in enumerate(words))
    return " ".join(words).upper() if rng.random() < 0.5 else " ".join(w + "##" for w in words)


def test_quality_separates_held_out_documents(spark):
    rng = random.Random(8)
    rows = [(i, made_up_document(rng, i % 3 > 0), "clash") for i in range(600)] + [(900, None, None), (901, "", None), (902, "  \n", None), (None, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality_score string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(None, 1), (5, None), (6, 7), (1, 1)], "doc_id long, quality int")
    scored = score_quality(docs, learn_quality(docs, labels))
    assert scored.columns == docs.columns
    got = {r["doc_id"]: r["quality_score"] for r in scored.collect()}
    assert all(0 <= s <= 1 for s in got.values()) and len(got) == len(rows)
    right = [(got[i] >= 0.5) == (i % 3 > 0) for i in range(400, 600)]
    assert sum(right) >= 195
    assert got[900] == got[901]
    assert score_quality(docs.limit(0), learn_quality(docs, labels)).count() == 0
    unlearned = score_quality(docs, learn_quality(docs, labels.limit(0)))
    assert {r["quality_score"] for r in unlearned.collect()} == {0.5}


def test_statistics_of_a_text_do_not_depend_on_its_neighbours():
    texts = ["One two, three.\nOne two!", None, "", "é ☃ " * 30, "A" * 40]
    together = document_statistics(texts)
    assert together.shape == (5, N_STATISTICS) and np.isfinite(together).all()
    assert not together[1:3].any()
    for text, row in zip(texts, together):
        assert np.allclose(document_statistics([text])[0], row)


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(2).normal(size=(20, 5))
    rows = FourierFeatures.draw(np.zeros(5), np.ones(5), 20_000, 2.0, 3).of(points)[:, 1:]
    distances = ((points[:, None] - points[None]) ** 2).sum(axis=2)
    assert np.abs(rows @ rows.T - np.exp(-distances / 8)).max() < 0.05


@pytest.mark.parametrize("planes", [2, 7, 28])
def test_bit_counts_give_exact_products(planes):
    rng = np.random.default_rng(planes)
    half = 1 << planes - 1
    a, b = rng.integers(-half, half, (30, 64)), rng.integers(-half, half, (5, 64))
    left, right = bit_planes(a, planes), bit_planes(b, planes)
    assert (inner_products(left, right) == a @ b.T).all()
    assert (squared_norms(left) == (a * a).sum(axis=1)).all()
    assert (component_sums(left) == a.sum(axis=0)).all()
    chosen, distance = nearest(left, right)
    every = ((a[:, None] - b[None]) ** 2).sum(axis=2)
    assert (chosen == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def plain_clusters(rows: list[tuple[int, list[int]]], clusters: int, rounds: int):
    seeds = sorted(rows, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:clusters]
    centroids = [list(v) for _, v in seeds]
    far = lambda v, c: sum((x - y) ** 2 for x, y in zip(v, c))
    for turn in range(rounds + 1):
        chosen = [min(range(len(centroids)), key=lambda c: (far(v, centroids[c]), c)) for _, v in rows]
        for c in range(len(centroids)) if turn < rounds else ():
            mine = [v for (_, v), n in zip(rows, chosen) if n == c]
            if mine:
                centroids[c] = [sum(x) // len(mine) for x in zip(*mine)]
    return centroids, {i: (c, far(v, centroids[c])) for (i, v), c in zip(rows, chosen)}


def test_clusters_equal_a_plain_computation(spark):
    rng = random.Random(6)
    centres = [[rng.uniform(-1, 1) for _ in range(64)] for _ in range(4)]
    rows = [(i, [x + rng.gauss(0, 0.3) for x in rng.choice(centres)]) for i in range(250)]
    rows += [(300 + i, rows[0][1]) for i in range(20)] + [(400, [-37.5] * 64), (401, [0.0] * 64)]
    odd = [(500, None), (501, [0.1] * 63), (502, [None] * 64), (503, [math.nan] * 64), (504, [math.inf] * 64), (505, [])]
    df = spark.createDataFrame([(i, v, i) for i, v in rows + odd], "vec_id long, embedding array<double>, cluster long").repartition(5)
    whole = [(i, [math.floor(64 * x) for x in v]) for i, v in rows]
    for clusters in (6, 1):
        vectors, centroids = cluster_vectors(df, clusters=clusters)
        want, assigned = plain_clusters(whole, clusters, 3)
        assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in vectors.collect()} == assigned
        assert [r["centroid"] for r in centroids.orderBy("cluster").collect()] == want
        assert sum(r["inertia"] or 0 for r in centroids.collect()) == sum(d for _, d in assigned.values())
    few, centroids = cluster_vectors(df.filter("vec_id < 3"))
    assert few.count() == centroids.count() == 3
    assert [x.count() for x in cluster_vectors(df.limit(0))] == [0, 0]
