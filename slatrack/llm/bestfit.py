"""Best-fit packing of tokenised documents into fixed-length training sequences.

A document stays whole unless it is longer than a sequence; a longer one is
cut into full sequences, led by what is left over. Each task packs its
documents block by block. It counts the pieces of every length and looks for
combinations that fill a sequence exactly: a piece with one, two or three
others. Tables of the sums that one, two and three available lengths can make
answer this without a search, and one combination is used as often as the
counts allow. What remains is placed by best fit. Nothing is shuffled, and a
block leaves about one sequence open.
"""

from __future__ import annotations

import os
import re
from collections import Counter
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

# A space before a character that isn't white space always begins a new word
# of a byte-level tokenizer. The class lists Unicode's white space.
_WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD_START = re.compile(f"(?= [^{_WHITE}])")
_OTHER_SPACE = re.compile(f" (?:[{_WHITE}]|$)|\\x00")
_MARK = " \x00"  # a word of its own


@dataclass(frozen=True)
class FitParams:
    """`capacity`: ids in a sequence. `end_id`: closes every document.
    `block_ids`: ids that a task packs together. `cached_words`: distinct words
    whose ids a worker remembers."""

    capacity: int = 1024
    end_id: int = 2
    block_ids: int = 8_000_000
    cached_words: int = 500_000


def split_words(text: str) -> list[str]:
    """Parts of a text that a byte-level tokenizer encodes independently."""
    if _OTHER_SPACE.search(text):
        return _WORD_START.split(text)
    return text.replace(" ", "\x00 ").split("\x00")


class ByteTokenizer:
    """Ids of whole texts by a byte-level vocabulary, encoding each distinct word once."""

    def __init__(self, path: str, params: FitParams):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.params = params
        self.mark = self._encode([_MARK])[0]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(1, np.int64)  # word w has the ids from starts[w] to starts[w + 1]

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _joined(self, words: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of words that begin with a space, and how many each has, from one text with a mark after every word.

        One text costs far less than a text for each word. None if the
        vocabulary doesn't keep the marks apart.
        """
        if not self.mark:
            return None
        ids = np.array(self._encode([_MARK.join([*words, ""])])[0], np.uint32)
        ends = np.flatnonzero(ids == self.mark[-1])
        if len(ends) != len(words):
            return None
        marks = ends[:, None] - np.arange(len(self.mark))
        return np.delete(ids, marks.ravel()), np.diff(ends, prepend=-1) - len(self.mark)

    def _learn(self, words: list[str]) -> None:
        alone = [w for w in words if w[:1] != " " or "\x00" in w]
        spaced = list(set(words).difference(alone))
        self.known.update(zip(chain(alone, spaced), range(len(self.known), len(self.known) + len(words))))
        found, sizes = [self.ids], []
        for group, joined in ((alone, False), (spaced, True)):
            for lo in range(0, len(group), 10_000):
                some = group[lo:lo + 10_000]
                if not (joined and (part := self._joined(some))):
                    ids = self._encode(some)
                    part = np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(map(len, ids), np.int64)
                found.append(part[0])
                sizes.append(part[1])
        self.ids = np.concatenate(found)
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.concatenate(sizes))])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All documents' ids end to end, each closed by the end id, and the n + 1 offsets."""
        if len(self.known) > self.params.cached_words:
            self._forget()
        split = [split_words(t or "") for t in texts]
        if new := set(chain.from_iterable(split)).difference(self.known):
            self._learn(list(new))
        which = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64)
        sizes = self.starts[which + 1] - self.starts[which]
        ends = np.cumsum(sizes)
        at = np.repeat(self.starts[which] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)
        of_text = ends[np.cumsum([len(each) for each in split]) - 1]
        ids = np.insert(self.ids[at], of_text, self.params.end_id)
        return ids.astype("<u4"), np.concatenate([[0], of_text + np.arange(1, len(texts) + 1)])


@lru_cache(maxsize=1)
def _tokenizer(path: str, params: FitParams) -> ByteTokenizer:
    """One tokenizer for all tasks that a Python worker runs, so that it stays warm."""
    return ByteTokenizer(path, params)


class _Lengths:
    """How many pieces of each length are left, and which sums they can make."""

    def __init__(self, counts: np.ndarray):
        self.left = counts.copy()
        self.some = counts > 0
        self.pairs = np.convolve(self.some, self.some)[:len(counts)].astype(np.int64)  # ordered pairs by their sum

    def take(self, length: int, n: int = 1) -> None:
        """Remove n pieces of a length, or give them back if n is negative."""
        self.left[length] -= n
        have = self.left[length] > 0
        if have != self.some[length]:
            sign = 1 if have else -1
            if have:
                self.some[length] = True
            sums = self.some[:len(self.some) - length]
            self.pairs[length:] += sign * 2 * sums
            if 2 * length < len(self.some):
                self.pairs[2 * length] -= sign
            self.some[length] = have

    def _two(self, total: int) -> tuple[int, ...] | None:
        if total < 2 or not self.pairs[total]:
            return None
        low = np.arange(1, total // 2 + 1)
        for a in low[self.some[low] & self.some[total - low]][:2].tolist():
            if 2 * a < total or self.left[a] > 1:
                return total - a, a
        return None

    def exactly(self, gap: int, most: int) -> tuple[int, ...] | None:
        """Up to `most` (three) lengths that add up to `gap`, longest first."""
        if self.some[gap]:
            return (gap,)
        if most > 1 and (pair := self._two(gap)):
            return pair
        first = np.arange(gap - 2 if most > 2 else 0, 0, -1)
        for a in first[self.some[first] & (self.pairs[gap - first] > 0)].tolist():
            self.take(a)
            pair = self._two(gap - a)
            self.take(a, -1)
            if pair:
                return a, *pair
        return None

    def longest(self, room: int) -> int:
        """The longest length left that fits, or 0."""
        fits = np.flatnonzero(self.some[:room + 1])
        return int(fits[-1]) if len(fits) else 0


def plan(counts: np.ndarray, most: int) -> Iterator[tuple[dict[int, int], int]]:
    """Fill sequences with `counts[n]` pieces of n ids; the capacity is the last index.

    From the longest piece down, a sequence is completed by up to `most` pieces
    that fill it exactly, or else gets the longest piece that fits. Yields (how
    many pieces of each length a sequence takes, how many such sequences).
    """
    lengths, capacity = _Lengths(counts), len(counts) - 1
    for first in np.flatnonzero(counts)[::-1].tolist():
        while lengths.left[first] > 0:
            pieces, room, rest = [], capacity, (first,)
            while rest:
                for n in rest:
                    lengths.take(n)
                    pieces.append(n)
                    room -= n
                longest = lengths.longest(room)
                rest = longest and (lengths.exactly(room, most) or (longest,))
            each = Counter(pieces)
            more = min(int(lengths.left[n]) // k for n, k in each.items())
            for n, k in each.items():
                lengths.take(n, k * more)
            yield each, more + 1


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence (from 0) and the offset in it of every piece.

    Using up short pieces for exact triples can cost more later than it saves,
    so the better of two plans is taken.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    counts = np.bincount(lengths, minlength=capacity + 1)
    by_length = np.argsort(lengths, kind="stable")
    next_piece = np.cumsum(counts) - counts
    opened = 0
    for pieces, times in min((list(plan(counts, most)) for most in (3, 1)), key=lambda p: sum(n for _, n in p)):
        at = 0
        for n, k in pieces.items():
            some = by_length[next_piece[n]:next_piece[n] + k * times]
            next_piece[n] += k * times
            sequence[some] = opened + np.repeat(np.arange(times), k)
            offset[some] = at + np.tile(np.arange(k), times) * n
            at += n * k
        opened += times
    return sequence, offset


def cut_documents(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, number and start of every piece of documents of `sizes` ids (1 or more)."""
    pieces = -(-sizes // capacity)
    doc = np.repeat(np.arange(len(sizes)), pieces)
    number = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    lead = sizes - (pieces - 1) * capacity  # ids of the first piece
    return doc, number, np.where(number == 0, 0, lead[doc] + (number - 1) * capacity)


def pack_best_fit(docs: DataFrame, tokenizer: str | None = None, key: str = "doc_id",
                  text: str = "text", params: FitParams = FitParams()) -> DataFrame:
    """Place every document's ids in sequences, whole where they fit one.

    `tokenizer` is the path of a byte-level vocabulary that every executor can
    read; by default `byte_bpe_50k.json` in the folder that TOKENIZER_DIR
    names. Returns one row per piece: `key`, piece (from 0), start (the
    document's ids before it), length, ids (unsigned little-endian 32-bit),
    sequence_id and offset (in the sequence, without gaps). A null or empty
    text is the end id alone. Rows that share a key, null included, are packed
    as separate documents; other columns are left out, whatever their names. An
    empty table gives no rows.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    schema = T.StructType([
        T.StructField(key, docs.schema[key].dataType), T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()), T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _tokenizer(path, params)
        opened = TaskContext.get().partitionId() << 36

        def packed(parts: list[tuple[pa.Array, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
            nonlocal opened
            sizes = np.concatenate([np.diff(offsets) for _, _, offsets in parts])
            doc, number, start = cut_documents(sizes, params.capacity)
            length = np.minimum(np.append(start[1:], 0) - start, params.capacity)
            last = np.append(doc[1:] != doc[:-1], True)
            length[last] = (sizes[doc] - start)[last]
            sequence, offset = place(length, params.capacity)
            lo = first = 0
            for keys, ids, offsets in parts:  # a slice of text at a time, as it was read
                hi = lo + int(np.searchsorted(doc[lo:], first + len(keys)))
                ends = np.concatenate([[0], np.cumsum(length[lo:hi])]) * 4
                data = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), hi - lo, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [keys.take(pa.array(doc[lo:hi] - first)), pa.array(number[lo:hi], pa.int32()),
                     pa.array(start[lo:hi]), pa.array(length[lo:hi]), data.cast(pa.binary()),
                     pa.array(opened + sequence[lo:hi]), pa.array(offset[lo:hi])], names=schema.names)
                lo, first = hi, first + len(keys)
            opened += int(sequence.max()) + 1

        parts, held = [], 0
        for batch in batches:
            for part in slices(batch, "text"):
                ids, offsets = encoder.encode(part["text"].to_pylist())
                parts.append((part["key"], ids, offsets))
                held += len(ids)
                if held >= params.block_ids:
                    yield from packed(parts)
                    parts, held = [], 0
        if parts:
            yield from packed(parts)

    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, schema)
