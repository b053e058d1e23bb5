"""Connected components against a search from each node."""

from __future__ import annotations

import random

from slatrack.llm.components import connected_components


def test_components_of_chains_stars_and_rings(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 200)]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)] + [(5, 5), (None, 7)]
    near = {}
    for a, b in edges:
        if a is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    expected = {}
    for node in sorted(near):
        todo = [node] if node not in expected else []
        while todo:
            at = todo.pop()
            if at not in expected:
                expected[at] = node
                todo += near[at]
    table = spark.createDataFrame(edges, "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(table).collect()}
    assert found == expected


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).collect() == []
