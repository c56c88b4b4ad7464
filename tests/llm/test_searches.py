"""Nearest-neighbour searches and connected components against brute force, on
made-up rows with copies, ties and odd vectors."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelake.llm import vector_search
from hirelake.llm.code_search import nearest_codes, sign_code
from hirelake.llm.components import connected_components
from hirelake.llm.vector_search import nearest_vectors

VECTORS = "vec_id long, embedding array<float>, ids string"


def test_components_reach_the_smallest_node(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(100, 180)] + [(300, i) for i in range(200, 260)] + [(5, 5), (9, 7), (7, 9), (None, 3)]
    nodes = rng.sample(range(1000, 9000), 200)
    edges += [(rng.choice(nodes), rng.choice(nodes)) for _ in range(150)]
    parent: dict[int, int] = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {x: root(x) for x in parent}
    assert len(found) == len(parent)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    centers = rng.normal(size=(20, 24))
    rows = [(i, (centers[i % 20] + 0.4 * rng.normal(size=24)).astype(np.float32).tolist(), "x") for i in range(900)]
    common = rows[7][1]
    rows += [(i, common, None) for i in range(1000, 1400)]
    rows += [(2000, None, None), (2001, [0.0] * 24, None), (2002, [float("nan")] * 24, None), (2003, [None] * 24, None),
             (2004, [float("inf")] + [1.0] * 23, None), (None, common, None), rows[3], (2010, [1.0, 2.0], None), (2020, [2.0, 1.0], None)]
    return rows


def test_nearest_vectors(spark, vectors):
    found = nearest_vectors(spark.createDataFrame(vectors, VECTORS), F.col("vec_id") % 10 == 0, k=5).collect()
    usable = {r[0]: np.array(r[1], float) for r in vectors if r[0] is not None and r[0] < 2000}
    ids = np.array(sorted(usable))
    matrix = np.stack([usable[i] for i in ids])
    norms = np.linalg.norm(matrix, axis=1)
    hits = wanted = 0
    for query in ids[ids % 10 == 0]:
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        scores = matrix @ usable[query] / (norms * np.linalg.norm(usable[query]))
        order = [i for i in np.lexsort((ids, -np.round(scores, 12))) if ids[i] != query][:5]
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert all(r.score == pytest.approx(scores[np.searchsorted(ids, r.vec_id)]) for r in own)
        hits += len({r.vec_id for r in own} & set(ids[order].tolist()))
        wanted += 5
        if query >= 1000:  # its copies tie; the smaller ids come first
            assert [r.vec_id for r in own] == [i for i in (7, *range(1000, 1010)) if i != query][:5]
    assert hits >= 0.9 * wanted
    assert [(r.query_id, r.vec_id) for r in found if r.query_id >= 2000] == [(2010, 2020), (2020, 2010)]


def test_a_crowded_bucket_is_compared_in_small_pieces(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 8 * 50)
    matrix = np.random.default_rng(6).normal(size=(600, 8)) * 0.02 + np.arange(1, 9)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(matrix)], "key long, vector array<double>")
    for side in vector_search._placed(rows.filter("key < 200"), rows, 2, 3):
        assert side.groupBy(*vector_search.PLACE).count().agg(F.max("count")).head()[0] < 100
    found = nearest_vectors(rows, F.col("key") < 200, k=3, id_col="key", vector_col="vector").collect()
    unit = matrix / np.linalg.norm(matrix, axis=1)[:, None]
    scores = unit @ unit.T - 2 * np.eye(600)
    best = {(q, i) for q in range(200) for i in np.argsort(-scores[q])[:3].tolist()}
    assert len(found) == 600 and len(best & {(r.query_id, r.key) for r in found}) >= 540


def test_few_vectors_are_all_found(spark, vectors):
    few = spark.createDataFrame(vectors[:4], VECTORS)
    assert nearest_vectors(few, F.col("vec_id") == 0).count() == 3
    assert nearest_vectors(few.limit(0), F.col("vec_id") == 0).count() == 0


def test_nearest_codes_are_exact(spark, vectors):
    codes = spark.createDataFrame(vectors, VECTORS).select("vec_id", sign_code("embedding").alias("code"), "ids")
    found = nearest_codes(codes, F.col("vec_id") % 10 == 0, k=7).collect()
    known = {r.vec_id: r.code for r in codes.collect() if r.vec_id is not None and r.code is not None}
    assert known[7] == int("".join("1" if x > 0 else "0" for x in vectors[7][1]), 2)
    for query in (i for i in known if i % 10 == 0):
        order = sorted(((known[query] ^ c).bit_count(), i) for i, c in known.items() if i != query)[:7]
        assert sorted((r["rank"], r.distance, r.vec_id) for r in found if r.query_id == query) == [(n + 1, d, i) for n, (d, i) in enumerate(order)]


def test_full_width_codes(spark):
    rng = random.Random(4)
    known = {i: rng.getrandbits(64) - (1 << 63) for i in range(300)}
    codes = spark.createDataFrame(list(known.items()), "vec_id long, code long")
    found = nearest_codes(codes, F.col("vec_id") < 5, k=3).collect()
    for query in range(5):
        order = sorted((((known[query] ^ c) & (1 << 64) - 1).bit_count(), i) for i, c in known.items() if i != query)[:3]
        assert sorted((r.distance, r.vec_id) for r in found if r.query_id == query) == order
