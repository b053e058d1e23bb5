"""Benchmark spans against a search of every window."""

from __future__ import annotations

import random
import re

from slatrack.llm import decontaminate
from pyspark.sql import functions as F


def words(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(docs, items, span=13):
    windows = {}
    for item, text in items:
        own = words(text)
        size = min(span, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            windows.setdefault(tuple(own[i:i + size]), set()).add(str(item))
    rows = []
    for key, text in docs:
        own, hit, found = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(own) - size + 1):
                if tuple(own[i:i + size]) in windows:
                    found |= windows[tuple(own[i:i + size])]
                    hit |= set(range(i, i + size))
        rows.append((key, len(own), len(hit), sorted(found)))
    return sorted(rows)


def made_up_tables():
    rng = random.Random(9)
    few, many = ["a", "b"], [f"w{i}" for i in range(200)]
    items = [(i, " ".join(rng.choices(many, k=rng.randrange(13, 60)))) for i in range(12)]
    items += [(20, " ".join(rng.choices(few, k=30))), (21, "short item HERE"), (22, "one"), (23, ""), (24, None),
              (25, items[0][1]), (26, items[1][1] + " " + items[2][1])]
    docs = []
    for i in range(60):
        own = rng.choices(few if i % 10 == 0 else many, k=rng.randrange(0, 90))
        if i % 3 == 0:
            passage = words(rng.choice(items[:13])[1])
            at, size = rng.randrange(len(own) + 1), rng.randrange(11, 20)
            own[at:at] = passage[:size] if i % 2 else passage[-size:]
        docs.append((i, ", ".join(own).upper() if i % 4 else " ".join(own)))
    return [*docs, (100, None), (101, ""), (102, "a short item here, one")], items


def test_spans_equal_brute_force(spark):
    docs, items = made_up_tables()
    found = decontaminate.find_benchmark_spans(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in found) == brute_force(docs, items)


def test_short_items_of_several_lengths_take_one_pass(spark, tmp_path):
    rng = random.Random(4)
    docs = [(i, " ".join(rng.choices("abcd", k=rng.randrange(40)))) for i in range(40)]
    items = [(n, " ".join(rng.choices("abcd", k=n))) for n in range(1, 16)]
    spark.createDataFrame(docs, "key long, text string").write.parquet(f"{tmp_path}/docs")
    table = spark.read.parquet(f"{tmp_path}/docs")
    tokens = table.select("key", decontaminate.words(F.col("text")).alias("words")).withColumn("n_words", F.size("words"))
    own = spark.createDataFrame(items, "item long, text string").select(
        "item", decontaminate.words(F.col("text")).alias("words")).withColumn("length", F.size("words"))
    lined = decontaminate._alignments(tokens, own, decontaminate.SpanParams())
    assert lined._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1
    found = decontaminate.find_benchmark_spans(table, own.select("item", F.array_join("words", " ").alias("text")),
                                               key="key", item_key="item").collect()
    assert sorted((r["key"], r["n_words"], r["n_hit"], r["items"]) for r in found) == brute_force(docs, items)


def test_rows_that_share_an_id_stay_apart(spark):
    docs, items = made_up_tables()
    docs = [(None if k % 2 else 7, t) for k, t in docs] + [(7, docs[3][1])] * 2
    found = decontaminate.find_benchmark_spans(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string")).collect()
    assert (sorted((r["doc_id"] or 0, r["n_words"], r["n_hit"], r["items"]) for r in found)
            == brute_force([(k or 0, t) for k, t in docs], items))


def test_drop_contaminated_keeps_the_rest(spark):
    docs, items = made_up_tables()
    docs += docs[:5]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("key", F.lit("x"))
    kept = decontaminate.drop_contaminated(table, spark.createDataFrame(items, "item_id long, text string"))
    bad = {k for k, n, hit, _ in brute_force(docs, items) if hit and 20 * hit >= n}
    assert kept.columns == table.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(k for k, _ in docs if k not in bad)


def test_empty_tables(spark):
    docs, items = made_up_tables()
    none = spark.createDataFrame([], "item_id long, text string")
    found = decontaminate.find_benchmark_spans(spark.createDataFrame(docs, "doc_id long, text string"), none)
    assert {(r["n_hit"], tuple(r["items"])) for r in found.collect()} == {(0, ())}
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert decontaminate.find_benchmark_spans(
        empty, spark.createDataFrame(items, "item_id long, text string")).collect() == []
