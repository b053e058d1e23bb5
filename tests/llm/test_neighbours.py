"""Neighbours found through the index against all inner products."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from slatrack.llm import neighbours
from slatrack.llm.neighbours import NeighbourParams


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)


def exact(vectors, query, k):
    scores = (vectors * vectors[query]).sum(axis=1)
    return [i for i in np.argsort(-scores, kind="stable").tolist() if i != query][:k]


def test_recall_over_several_parts(spark):
    vectors = np.random.default_rng(1).normal(size=(1200, 24)).astype(np.float32)
    vectors[700:740] = vectors[20]  # repeated vectors
    params = NeighbourParams(size=300, queries=20)
    rows = neighbours.nearest(table(spark, [(i, v.tolist()) for i, v in enumerate(vectors)]),
                              F.col("vec_id") % 20 == 0, params=params).collect()
    found = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert sorted(found) == list(range(0, 1200, 20))
    values, hits = vectors.astype(float), 0
    for q, own in found.items():
        assert [r for r, _, _ in own] == list(range(1, 21))
        assert [(-s, i) for _, i, s in own] == sorted((-s, i) for _, i, s in own)
        np.testing.assert_allclose([s for _, _, s in own], [values[i] @ values[q] for _, i, _ in own], rtol=1e-12)
        hits += len({i for _, i, _ in own} & set(exact(values, q, 20)))
    assert hits / (20 * len(found)) >= 0.9
    assert [i for _, i, _ in found[20]] == list(range(700, 720))  # ties go to the smaller key


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, None), (3, [0.0, 0.0]), (4, [float("nan"), 1.0]),
            (5, [float("inf"), 1.0]), (6, [1.0, None]), (7, []), (8, [3.0]), (None, [9.0, 9.0]), (1, [2.0, 0.0]), (9, [-1.0, 5.0])]
    found = neighbours.nearest(table(spark, rows), F.col("vec_id") % 2 == 0).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, 2.0), (0, 2, 9, -1.0)]


def test_repeated_keys_hide_no_neighbours(spark):
    vectors = np.random.default_rng(2).normal(size=(200, 8)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] * 2
    near = exact(vectors.astype(float), 0, 20)
    rows += [(near[0], vectors[near[0]].tolist())] * 60
    for size in (200, 16_384):  # lists in several parts, and in one
        found = neighbours.nearest(table(spark, rows), F.col("vec_id") == 0,
                                   params=NeighbourParams(size=size)).orderBy("rank").collect()
        assert [r["rank"] for r in found] == list(range(1, 21))
        assert len({r["vec_id"] for r in found}) == 20
        assert len({r["vec_id"] for r in found} & set(near)) >= 18


def test_larger_tables_read_a_smaller_share(spark):
    params, shares = NeighbourParams(), []
    for n in (500, 8000):
        vectors = np.random.default_rng(3).normal(size=(n, 12))
        pivots = vectors[:int(params.density * n ** 0.5)]
        rows = spark.createDataFrame([(i, v.tolist(), i % 20 == 0) for i, v in enumerate(vectors)],
                                     "key long, vector array<double>, query boolean")
        index = neighbours.with_orders(rows, pivots, params.listed).cache()
        effort = neighbours.fit_effort(index, len(pivots), 20, params)
        reads = []
        orders = {r["key"]: r["order"] for r in index.collect()}
        for q in range(0, 400, 20):
            asked = set(orders[q][:effort.lists])
            reads.append(sum(not asked.isdisjoint(o[:params.posted]) for o in orders.values()) / n)
        shares.append(np.mean(reads))
    assert shares[1] < 0.6 * shares[0]


def test_empty_table(spark):
    assert neighbours.nearest(table(spark, []), F.col("vec_id") == 0).collect() == []
