"""The audit against filters applied one after the other."""

from __future__ import annotations

import re
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from slatrack.llm import filter_audit, queries
from tests.conftest import sf_dir


def failing(docs):
    """Per document, the letters of the filters that it fails."""
    first = {}
    for d in docs:
        text = d["text"] or ""
        first[text] = min(first.get(text, d["doc_id"]), d["doc_id"])
    out = {}
    for d in docs:
        text = d["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        out[d["doc_id"]] = {name for name, fails in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": first[text] < d["doc_id"]}.items() if fails}
    return out


def expected(docs, labels):
    fails = failing(docs)
    good = {x["doc_id"] for x in labels if x["quality"] == 1}
    toxic = {x["doc_id"] for x in labels if x["toxic"] == 1}
    rows = []
    for part in {d["source"] or "" for d in docs}:
        ids = {d["doc_id"] for d in docs if (d["source"] or "") == part}
        made, total = [], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, name in enumerate(order, 1):
                failed = {i for i in ids if name in fails[i]}
                gone = left & failed
                left -= gone
                total[name] += len(gone)
                made.append((part, "".join(order), step, len(left), len(gone), len(failed - gone),
                             sum(fails[i] == {name} for i in ids), len(gone & good), len(gone & toxic), name))
        rows += [(*r[:-1], total[r[-1]]) for r in made]
    return sorted(rows)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_audit_of_documents(spark, folder):
    data = sf_dir(folder)
    docs, labels = (spark.read.parquet(f"{data}/{t}.parquet").collect() for t in ("documents", "labels"))
    assert sorted(map(tuple, queries.filter_interactions(spark, data).collect())) == expected(docs, labels)


def test_audit_of_odd_documents(spark, tmp_path):
    # Made-up documents: null, empty and very long texts, copies, and text that only looks blank.
    long = " ".join(f"w{k}" for k in range(60_000))
    texts = [None, "", " \t\n\x0b", "A", "a a a a", long, long, "\xa0", "ñÑ #", "x " * 500, "Ab " * 250]
    spark.createDataFrame([(k, t, None if k % 2 else "s") for k, t in enumerate(texts)] + [(99, "a", "")],
                          "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, 1, None), (5, None, 1), (6, 1, 1), (777, 1, 1)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs, labels = (spark.read.parquet(f"{tmp_path}/{t}.parquet").collect() for t in ("documents", "labels"))
    assert sorted(map(tuple, queries.filter_interactions(spark, str(tmp_path)).collect())) == expected(docs, labels)


def test_nulls_repeated_rows_clashing_names_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, True, None), (None, True, None), ("a", None, False)],
                                 "part string, failed boolean, n boolean")
    fails = {"x": F.col("failed"), "y": F.col("n")}
    found = filter_audit.audit_filters(rows, "part", fails, {"kept": F.col("failed")}).where("step = 1").collect()
    assert {(r["part"], r["filter"], r["kept"], r["removed"], r["lost_kept"]) for r in found} == {
        (None, "x", 0, 2, 2), (None, "y", 2, 0, 0), ("a", "x", 1, 0, 0), ("a", "y", 1, 0, 0)}
    assert filter_audit.audit_filters(rows.limit(0), "part", fails, {}).collect() == []
    copies = spark.createDataFrame([(1, "t"), (1, "t"), (None, "t"), (2, "t"), (3, None), (4, None)], "id int, text string")
    found = filter_audit.later_copy(copies, "id", "text").where("copy").collect()
    assert [r["id"] for r in found] == [2]
