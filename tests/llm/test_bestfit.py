"""Best-fit packing: whole documents, exact ids, full sequences."""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest

from slatrack.llm import bestfit, queries
from tests.conftest import sf_dir

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoded(texts, end_id):
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(VOCABULARY).encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [[*e.ids, end_id] for e in found]


def best_fit_decreasing(lengths, capacity):
    rooms, opened = [], 0
    for n in sorted(lengths, reverse=True):
        k = bisect_left(rooms, n)
        room = rooms.pop(k) if k < len(rooms) else capacity
        opened += room == capacity
        insort(rooms, room - n)
    return opened


def check_sequences(pieces, capacity):
    """Pieces of each sequence follow on one another from 0."""
    rows = defaultdict(list)
    for p in pieces:
        rows[p["sequence_id"]].append((p["offset"], p["length"]))
    for row in rows.values():
        end = 0
        for offset, length in sorted(row):
            assert offset == end and length > 0
            end += length
        assert end <= capacity
    return len(rows)


def test_documents_are_packed_whole(spark):
    data = sf_dir("sf0.001")
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{data}/documents.parquet").collect()}
    want = dict(zip(docs, encoded(docs.values(), 2), strict=True))
    found = queries.best_fit_sequences(spark, data).collect()
    by_doc = defaultdict(list)
    for r in found:
        by_doc[r["doc_id"]].append(r)
    assert set(by_doc) == set(want)
    for doc, pieces in by_doc.items():
        pieces.sort(key=lambda r: r["piece"])
        ids, at = want[doc], 0
        assert [r["piece"] for r in pieces] == list(range(-(-len(ids) // 1024)))
        for r in pieces:
            assert r["start"] == at and (r["length"] == 1024 or r["piece"] == 0)
            assert r["ids_crc32"] == crc32(np.array(ids[at:at + r["length"]], "<u4").tobytes())
            at += r["length"]
        assert at == len(ids)
    opened = check_sequences(found, 1024)
    assert opened <= best_fit_decreasing([r["length"] for r in found], 1024)


def test_odd_texts_keys_and_names(spark):
    # Made-up texts: nothing, white space of all kinds, a control character, one very long word and text.
    texts = [None, "", " ", "a  b", " \n x", "x\x00 y", "a\t b", "a \x1c b\x1c c", "a　 b \xa0 c", "\n\n  \n d ", "w" * 5000,
             "ñandú, don't! " * 9000]
    keys = ["k", None, "k", *map(str, range(len(texts) - 3))]
    table = spark.createDataFrame([(k, t, 1) for k, t in zip(keys, texts, strict=True)], "id string, text string, ids int")
    params = bestfit.FitParams(capacity=50, end_id=7, block_ids=100)
    found = bestfit.pack_best_fit(table, VOCABULARY, key="id", params=params).collect()
    got = defaultdict(bytes)
    for r in sorted(found, key=lambda r: r["start"]):
        if r["id"] not in ("k", None):
            got[r["id"]] += bytes(r["ids"])
    assert [np.frombuffer(got[k], "<u4").tolist() for k in keys[3:]] == encoded(texts[3:], 7)
    assert sum(r["length"] for r in found if r["id"] in ("k", None)) == sum(map(len, encoded(texts[:3], 7)))
    check_sequences(found, 50)
    assert bestfit.pack_best_fit(table.limit(0), VOCABULARY, key="id").collect() == []


@pytest.mark.parametrize("low, high, n", [(1, 2, 3000), (600, 601, 100), (1, 1025, 3000), (300, 700, 2000), (1, 40, 5000)])
def test_few_sequences_are_opened(low, high, n):
    lengths = np.random.default_rng(0).integers(low, high, n)
    sequence, offset = bestfit.place(lengths, 1024)
    rows = [{"sequence_id": s, "offset": o, "length": k} for s, o, k in zip(sequence, offset, lengths, strict=True)]
    assert check_sequences(rows, 1024) <= best_fit_decreasing(lengths.tolist(), 1024)


def test_new_words_are_encoded_together():
    encoder = bestfit.ByteTokenizer(VOCABULARY, bestfit.FitParams())
    plain, asked = encoder.tokenizer, []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            asked.extend(texts)
            return plain.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counting()
    texts = [" ".join(f"w{n}é's" for n in range(500)), "a \x00 b\x00c  d\n\n e", " x\t", "", None]
    ids, offsets = encoder.encode(texts)
    assert len(asked) < 20
    for text, lo, hi in zip(texts, offsets, offsets[1:]):
        assert ids[lo:hi].tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 2]
