"""Packed pieces put back together."""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

from slatrack.llm import packing
from slatrack.llm.packing import PackParams


def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_every_id_lies_in_one_piece(spark, small_dir):
    odd = [(None, "a\x01b \x01 c"), (-1, None), (-2, ""), (-3, "x <|endoftext|> Σς é\x1cq"), (-4, "same"), (-5, "same")]
    texts = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()] + odd
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    pieces = packing.pack_documents(docs).collect()
    tokenizer = Tokenizer.from_file(path())
    found, sequences = {}, {}
    for p in pieces:
        found.setdefault(p["doc_id"], []).append(p)
        sequences.setdefault(p["sequence_id"], []).append(p)
    for key, text in texts:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        own = sorted(found[key], key=lambda p: p["start"])
        assert [p["start"] for p in own] == np.cumsum([0, *(p["length"] for p in own[:-1])]).tolist()
        assert b"".join(p["ids"] for p in own) == np.array(ids, "<u4").tobytes()
        assert {p["doc_tokens"] for p in own} == {len(ids)}
    for own in sequences.values():
        own.sort(key=lambda p: p["offset"])
        assert [p["offset"] for p in own] == np.cumsum([0, *(p["length"] for p in own[:-1])]).tolist()
        assert sum(p["length"] for p in own) <= 2048
    used = sum(p["length"] for p in pieces)
    assert used / (2048 * len(sequences)) > 0.97


def test_classes_leave_little_room():
    for length in range(1, 5000):
        pieces = list(packing.cut(length, 2048, 1 / 32))
        assert sum(size for _, size in pieces) == length
        assert all(2048 * 31 / 32 - k <= k * size <= 2048 for k, size in pieces)


def test_forgotten_words_are_learned_again():
    encoder = packing.WordTokenizer(path(), PackParams(cached_words=3))
    for _ in range(2):
        ids, offsets = encoder.encode(["some more words than it remembers", "words"])
        assert ids[offsets[1]:].tolist() == encoder.tokenizer.encode("words", add_special_tokens=False).ids + [1]
        assert len(encoder.known) == 3


def test_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
