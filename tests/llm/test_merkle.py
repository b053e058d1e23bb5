"""The hash tree against a plain one, on rows that the tests make up and on small tables."""

from __future__ import annotations

from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from slatrack.llm import merkle, queries
from tests.conftest import sf_dir

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = [*(row[c] for c in FIELDS[:-1]), text]
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(digests):
    """The root, and every node's steps: the digests to its left and right."""
    steps, nodes, ways = [[] for _ in digests], digests, [[k] for k in range(len(digests))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 3, len(nodes))) for k in range(0, len(nodes), 3)]
        for run in runs:
            for k in run:
                for start in ways[k]:
                    steps[start].append(("".join(nodes[j] for j in run if j < k), "".join(nodes[j] for j in run if j > k)))
        ways = [[start for k in run for start in ways[k]] for run in runs]
        nodes = [digest(*(nodes[k] for k in run)) for run in runs]
    return nodes[0], steps


def expected(rows):
    sources = sorted({r["source"] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r["source"] == s), key=lambda r: r["doc_id"]) for s in sources]
    trees = [tree([leaf(r, r["text"]) for r in group]) for group in groups]
    root, above = tree([subroot for subroot, _ in trees])
    out = []
    for group, (subroot, steps), suffix in zip(groups, trees, above, strict=True):
        for r, own in zip(group, steps, strict=True):
            text, path = r["text"], own + suffix
            if text is not None and crc32(str(r["doc_id"]).encode()) % 2 == 0:
                text = text.replace("\n", "")
            folded = leaf(r, text)
            for left, right in path:
                folded = digest(left, folded, right)
            out.append((r["doc_id"], leaf(r, r["text"]), subroot, root, digest(*(a + b for a, b in path)), folded,
                        folded == root))
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_manifest_of_documents(spark, folder):
    found = queries.dataset_manifest(spark, sf_dir(folder))
    assert sorted(map(tuple, found.collect())) == expected(spark.read.parquet(f"{sf_dir(folder)}/documents.parquet").collect())


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 1, "": 4, "é": 3}, {"a": 10, "b": 2188, None: 9, "z": 1}])
def test_manifest_of_trees_of_any_size(spark, tmp_path, sizes):
    # Made-up rows, among them null and empty texts and one very long one.
    texts = ["a\nb", None, "", "\n", "é\n" * 50_000]
    rows = [(1000 * g + k, source, None, k, texts[k % 5 if k < 10 else 0])
            for g, (source, n) in enumerate(sizes.items()) for k in range(n)]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.dataset_manifest(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == expected(spark.read.parquet(f"{tmp_path}/documents.parquet").collect())


def test_repeated_rows_null_keys_and_clashing_names(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (None, "a", "y"), (2, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, source string, proof string")
    made = merkle.dataset_manifest(table.withColumns({"tree": F.lit(1), "at": F.lit(2)}), ["doc_id", "source", "proof"],
                                   keep=["doc_id", "proof", "tree", "at"])
    assert made.columns == ["doc_id", "tree", "at", "leaf", "subroot", "root", "proof"]
    found = made.withColumn("folded", merkle.fold_proof(F.col("leaf"), F.col("proof"))).collect()
    assert len(found) == 4 and all(r["folded"] == r["root"] for r in found)
    assert merkle.dataset_manifest(table.limit(0), ["doc_id"]).collect() == []


def test_trees_higher_than_a_block(spark):
    rows = [(k, "a" if k < 100 else "b") for k in range(110)]
    table = spark.createDataFrame(rows, "doc_id long, source string")
    low, high = (merkle.dataset_manifest(table, ["doc_id"], keep=["doc_id"], block_levels=n).orderBy("doc_id").collect()
                 for n in (2, 7))
    assert low == high and len(low) == 110
