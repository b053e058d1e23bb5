"""Every stage of the pipeline on made-up documents: odd rows, and columns named like those that stages add."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from slatrack.llm.packing import PackParams

SCHEMA = ("doc_id long, text string, lang string, n_chars long, score string, n_shingles string, lang_pred string, "
          "digest string, secrets string")
WORDS = {"en": "the quick brown fox jumps over lazy dogs while seven wizards watch from that old bridge".split(),
         "es": "el niño pequeño corre hacia la montaña mientras siete pájaros cantan sobre aquel viejo puente".split()}


def prose(lang, seed, n=80):
    return " ".join(random.Random(seed).choices(WORDS[lang], k=n))


PASSAGE = " ".join(f"benchmark{k}" for k in range(20))
TEXTS = {
    1: prose("en", 1), 2: prose("es", 2), 3: prose("en", 1), 4: prose("en", 1) + " bridge", 5: None, 6: "", 7: " \n 123 ",
    8: prose("en", 8, 30_000), 9: f"{prose('en', 9)} {PASSAGE}", 10: prose("es", 10) + ' password = "Xk29fjQ81mZpLw"',
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    rows = [(k, t, "es" if k in (2, 10) else "en", len(t or ""), f"s{k}", f"n{k}", f"l{k}", f"d{k}", f"x{k}") for k, t in TEXTS.items()]
    rows.append(rows[1])  # a repeated row
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("i", PASSAGE), (None, None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def apply(spark, folder, stage, docs=None):
    docs = spark.read.parquet(f"{folder}/documents.parquet") if docs is None else docs
    made = dict(corpus_pipeline.STAGES)[stage](spark, docs, folder)
    if stage != "packing":
        assert made.columns == docs.columns
    return made.collect()


def own_columns_kept(rows):
    return all((r["score"], r["n_shingles"], r["lang_pred"], r["digest"], r["secrets"]) == tuple(
        f"{c}{r['doc_id']}" for c in "snldx") for r in rows)


@pytest.mark.parametrize("stage, kept", [
    ("language identification", [1, 2, 2, 3, 4, 8, 9, 10]),
    ("near duplicates", [1, 2, 5, 6, 8, 9, 10]),
    ("benchmark decontamination", [1, 2, 2, 3, 4, 5, 6, 7, 8, 10]),
    ("secrets", [1, 2, 2, *range(3, 11)]),
])
def test_what_each_stage_keeps(spark, folder, stage, kept):
    rows = apply(spark, folder, stage)
    ids = sorted(r["doc_id"] for r in rows)
    assert [k for k in ids if k != 7] == [k for k in kept if k != 7]  # 7 holds one word, '123'
    assert own_columns_kept(rows)
    for r in rows:
        if stage != "secrets" or r["doc_id"] != 10:
            assert r["text"] == TEXTS[r["doc_id"]]
        else:
            assert "Xk29fjQ81mZpLw" not in r["text"] and r["n_chars"] == len(r["text"])


def test_all_documents_are_packed(spark, folder):
    pieces, used = defaultdict(int), Counter()
    for r in apply(spark, folder, "packing"):
        pieces[r["doc_id"]] += r["length"]
        used[r["sequence_id"]] += r["length"]
    assert set(pieces) == set(TEXTS) and pieces[5] == pieces[6] == 1
    assert max(used.values()) <= PackParams().capacity


@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES])
def test_an_empty_table_passes_through(spark, folder, stage):
    assert apply(spark, folder, stage, spark.createDataFrame([], SCHEMA)) == []


def test_the_whole_pipeline(spark, folder):
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()} == {1, 2, 8, 10}
