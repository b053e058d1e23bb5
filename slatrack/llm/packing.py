"""Harmonic packing of tokenised documents into fixed-length training sequences.

A piece of a document belongs to class k if k such pieces fit a sequence but
k + 1 do not; each sequence of class k takes exactly k pieces. Every task
fills its own sequences, so nothing is shuffled. A piece that would leave its
class's sequences too empty is cut down to the next class. What remains in the
open sequences of a task at its end, at most one for each class, is laid end
to end.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slatrack.llm.text import slices


@dataclass(frozen=True)
class PackParams:
    """`capacity`: ids in a sequence. `end_id`: closes every document.
    `padding`: largest share of a sequence that a class may leave empty.
    `cached_words`: distinct words whose ids a worker remembers."""

    capacity: int = 2048
    end_id: int = 1
    padding: float = 1 / 32
    cached_words: int = 500_000


class _Words(dict[str, int]):
    """Numbers words as they are looked up, and lists the new ones."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


class WordTokenizer:
    """Ids of whole texts, encoding each distinct word once.

    For tokenizers that never join characters across white space.
    """

    MARK = "\x01"  # set between words that are encoded together

    def __init__(self, path: str, params: PackParams):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.limit = params.cached_words
        self.end_id = params.end_id
        self.known = _Words()
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(1, np.int64)  # word w has the ids from starts[w] to starts[w + 1]
        (self.mark,) = self._ids(self.MARK)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _learn(self, words: list[str], together: int = 5000) -> None:
        """Add the ids of the words numbered last."""
        found, sizes = [self.ids], []
        for lo in range(0, len(words), together):
            some = words[lo:lo + together]
            if self.MARK in "".join(some):
                each = [self._ids(w) for w in some]
                found.append(np.array([i for ids in each for i in ids], np.uint32))
                sizes.append(np.array([len(ids) for ids in each], np.int64))
            else:
                ids = np.array([*self._ids(f" {self.MARK} ".join(some)), self.mark], np.uint32)
                sizes.append(np.diff(np.flatnonzero(ids == self.mark), prepend=-1) - 1)
                found.append(ids[ids != self.mark])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.concatenate(sizes))])
        self.ids = np.concatenate(found)

    def _forget(self) -> None:
        """Drop the words learned last, beyond those that a worker may remember."""
        while len(self.known) > self.limit:
            self.known.popitem()
        self.starts = self.starts[:len(self.known) + 1]
        self.ids = self.ids[:self.starts[-1]]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All documents' ids end to end, each closed by `end_id`, and the n + 1 offsets."""
        split = [(t or "").replace("\n", " ").replace("\r", " ").replace("\t", " ").split(" ")
                 for t in texts]
        count = sum(map(len, split))
        which = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64, count)
        if self.known.new:
            self._learn(self.known.new)
            self.known.new = []
        sizes = self.starts[which + 1] - self.starts[which]
        ends = np.cumsum(sizes)
        at = np.repeat(self.starts[which] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)
        of_text = ends[np.cumsum([len(each) for each in split]) - 1]
        ids = np.insert(self.ids[at], of_text, self.end_id)
        self._forget()
        return ids.astype("<u4"), np.concatenate([[0], of_text + np.arange(1, len(texts) + 1)])


@lru_cache(maxsize=1)
def _tokenizer(path: str, params: PackParams) -> WordTokenizer:
    """One tokenizer for all tasks that a Python worker runs, so that it stays warm."""
    return WordTokenizer(path, params)


def cut(length: int, capacity: int, padding: float) -> Iterator[tuple[int, int]]:
    """(class, size) of the pieces that a document of `length` ids is cut into."""
    while length:
        k = capacity // length if length < capacity else 1
        size = min(length, capacity)
        if k * size < capacity * (1 - padding):
            k += 1
            size = capacity // k
        yield k, size
        length -= size


Piece = tuple[object, int, bytes, int]  # document, start, ids, ids in the document


class _Packer:
    """Fills one task's sequences."""

    def __init__(self, first: int, params: PackParams):
        self.next, self.params = first, params
        self.open: dict[int, list[Piece]] = {}
        self.rows: list[tuple] = []

    def _close(self, pieces: list[Piece]) -> None:
        offset = 0
        for key, start, ids, total in pieces:
            self.rows.append((key, start, len(ids) // 4, ids, total, self.next, offset))
            offset += len(ids) // 4
        self.next += 1

    def add(self, key: object, ids: np.ndarray) -> None:
        start = 0
        for k, size in cut(len(ids), self.params.capacity, self.params.padding):
            piece = (key, start, ids[start:start + size].tobytes(), len(ids))
            start += size
            pieces = self.open.setdefault(k, [])
            pieces.append(piece)
            if len(pieces) == k:
                self._close(self.open.pop(k))

    def finish(self) -> None:
        """Lay the pieces of all open sequences end to end, cutting where one is full."""
        room, pieces = self.params.capacity, []
        for k in sorted(self.open):
            for key, start, ids, total in self.open[k]:
                while ids:
                    part, ids = ids[:4 * room], ids[4 * room:]
                    pieces.append((key, start, part, total))
                    start += len(part) // 4
                    room -= len(part) // 4
                    if not room:
                        self._close(pieces)
                        room, pieces = self.params.capacity, []
        if pieces:
            self._close(pieces)
        self.open = {}


def pack_documents(docs: DataFrame, tokenizer: str | None = None, key: str = "doc_id",
                   text: str = "text", params: PackParams = PackParams()) -> DataFrame:
    """Cut every document's ids into pieces and place each in a sequence.

    `tokenizer` is the path of a vocabulary file that every executor can read;
    by default `word_bpe_49k.json` in the folder that TOKENIZER_DIR names.
    Returns one row per piece: `key`, start (the document's ids before it),
    length, ids (unsigned little-endian 32-bit), doc_tokens, sequence_id and
    offset (in the sequence). A null or empty text is the end id alone. Rows
    that share a key are packed as separate documents.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    schema = T.StructType([
        T.StructField(key, docs.schema[key].dataType), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType()), T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _tokenizer(path, params)
        packer = _Packer(TaskContext.get().partitionId() << 36, params)
        kind = None

        def ready() -> pa.RecordBatch:
            columns = list(zip(*packer.rows, strict=True)) or [[]] * len(schema)
            packer.rows = []
            types = (kind or pa.int64(), pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 3)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=schema.names)

        for batch in batches:
            kind = batch["key"].type
            for part in slices(batch, "text"):
                ids, offsets = encoder.encode(part["text"].to_pylist())
                for k, lo, hi in zip(part["key"].to_pylist(), offsets[:-1], offsets[1:], strict=True):
                    packer.add(k, ids[lo:hi])
                yield ready()
        packer.finish()
        if packer.rows:
            yield ready()

    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, schema)
