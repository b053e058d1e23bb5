"""Language, quality and toxicity, judged on documents that training did not see."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from slatrack.llm import language, quality, queries, toxicity


def test_held_out_languages(spark, mid_dir):
    truth = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "lang")
    rows = queries.document_languages(spark, mid_dir).where("held_out").join(truth, "doc_id").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) / len(rows) > 0.97
    assert all(0 <= r["score"] <= 1 for r in rows)


@pytest.mark.parametrize("query, label, least", [
    (queries.document_quality, "quality", 0.9), (queries.document_toxicity, "toxic", 0.75)])
def test_held_out_labels(spark, mid_dir, query, label, least):
    truth = spark.read.parquet(f"{mid_dir}/labels.parquet").select("doc_id", F.col(label).alias("label"))
    rows = query(spark, mid_dir).where("held_out").join(truth, "doc_id").collect()
    good = [r["score"] for r in rows if r["label"]]
    bad = [r["score"] for r in rows if not r["label"]]
    ordered = sum((g > b) + 0.5 * (g == b) for g in good for b in bad)
    assert ordered / (len(good) * len(bad)) > least
    assert all(r["predicted"] == (r["score"] >= 0.5) for r in rows)


ODD = [(1, None), (2, ""), (3, "12 !?"), (4, "é"), (5, "word " * 50_000), (None, "the water"), (3, "12 !?")]


def test_odd_texts(spark):
    docs = spark.createDataFrame([(k, t, "old") for k, t in ODD], "doc_id long, text string, score string")
    taught = spark.createDataFrame([("the water and the stone", "en"), ("das Wasser und der Stein", "de"), (None, "en")],
                                   "text string, lang string")
    found = language.predict_languages(docs, language.fit_languages(taught)).collect()
    assert len(found) == len(ODD)
    assert {r["lang_pred"] for r in found if r["doc_id"] in (1, 2, 3)} == {"und"}
    assert {r["lang_pred"] for r in found if r["text"] == "the water"} == {"en"}


def test_models_without_examples(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    model = language.fit_languages(spark.createDataFrame([], "text string, lang string"))
    assert {r["lang_pred"] for r in language.predict_languages(docs, model).collect()} == {"und"}
    good = quality.predict_quality(docs, quality.fit_quality(docs, labels)).collect()
    toxic = toxicity.predict_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()
    assert len(good) == len(toxic) == len(ODD)
    assert len({r["score"] for r in good}) == len({r["score"] for r in toxic}) == 1
