"""The Jaccard join against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from slatrack.llm import jaccard
from slatrack.llm.jaccard import JaccardParams


def shingles(text, width):
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split() if w]
    if len(words) < width:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i:i + width]) for i in range(len(words) - width + 1))


def brute_force(rows, width, percent):
    sets = [shingles(t, width) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in set(group)}
    return sorted((key, len(s), least[g]) for (key, _), s, g in zip(rows, sets, group, strict=True))


def mutated_documents():
    """Made-up documents: templates, copies with some words changed, and short or odd texts."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = []
    for size, copies in ((120, 40), (60, 25), (15, 10), (6, 6)):
        template = rng.choices(words, k=size)
        for _ in range(copies):
            own = list(template)
            for _ in range(rng.randrange(0, max(2, size // 20))):
                own[rng.randrange(size)] = rng.choice(words)
            texts.append(" ".join(own))
    texts += [" ".join(rng.choices(words, k=rng.randrange(5, 80))) for _ in range(40)]
    texts += ["", None, " \t\n ", "One two", "one  TWO", "É two", "é two", "a b c d", "A b c d"]
    rng.shuffle(texts)
    return [(1000 - i, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("block", [2_000_000, 9_000])
def test_groups_equal_brute_force(spark, block):
    rows = mutated_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    params = JaccardParams(width=4, percent=85, block=block)
    found = jaccard.near_duplicates(docs, params=params).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, 4, 85)


def test_drop_keeps_one_row_of_each_group(spark):
    rows = mutated_documents()
    docs = spark.createDataFrame([(k, t, "x") for k, t in [*rows, *rows[:30]]],
                                 "doc_id long, text string, n_shingles string")
    kept = jaccard.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    worded = sorted(r["doc_id"] for r in kept.collect() if (r["text"] or "").strip())
    assert worded == sorted({least for _, n, least in brute_force(rows, 5, 80) if n})
    empty = [r for r in [*rows, *rows[:30]] if not (r[1] or "").strip()]
    assert kept.count() - len(worded) == len(empty)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard.near_duplicates(docs).collect() == []
    assert jaccard.drop_near_duplicates(docs).collect() == []


def test_coarse_metric_keeps_every_link_together():
    rng = np.random.default_rng(3)
    base = np.unique(rng.integers(0, 2**63, 400).astype(np.uint64))
    sets = [np.unique(np.concatenate([base[k:], rng.integers(0, 2**63, k).astype(np.uint64)]))
            for k in range(0, 200, 5)]
    profiles = np.array([np.frombuffer(jaccard._profile(s), np.uint8) for s in sets])
    root = jaccard.may_link(profiles, np.array([len(s) for s in sets]), 85)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            both = len(np.intersect1d(a, b))
            if 100 * both >= 85 * (len(a) + len(b) - both):
                assert root[i] == root[j]


def test_points_that_share_nothing_in_a_region():
    sets = [np.array(s, np.uint64) for s in ([1, 2, 3, 4], [1, 2, 8, 9], [20, 21], [1, 2, 3, 4, 5], [30])]
    points = np.arange(10, 15)
    assert jaccard.region_links(points, sets, 0, 80) == [(10, 13)]
    assert jaccard.region_links(points[:3], sets[:3], 0, 80) == []
    assert jaccard.region_links(points[:2], [sets[0], sets[2]], 0, 80) == []
