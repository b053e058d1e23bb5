"""Batched access to whole texts inside Spark tasks.

Spark hands a task its rows as Arrow batches. The helpers here cut a batch
into slices of about a megabyte of text, so that a task's memory is bounded by
one slice (or by its single longest text) and not by the batch, and give the
slices as flat NumPy arrays. No text is ever shortened.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES = 1_000_000

_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                         0xD6E8FEB86659FD93, 0x27D4EB2F165667C5], dtype=np.uint64)


def slices(batch: pa.RecordBatch, column: str, slice_bytes: int = SLICE_BYTES
           ) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of `batch`, each with about `slice_bytes` of text in `column`."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes.astype(np.int64)) // slice_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for lo, hi in zip(cuts[:-1], cuts[1:], strict=True):
        yield batch.slice(lo, hi - lo)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the n + 1 offsets between them."""
    filled = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = filled.buffers()
    at = np.frombuffer(offsets, np.int64)[filled.offset:filled.offset + len(filled) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts end to end, and the n + 1 offsets between them."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    return codes, np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def gram_hashes(values: np.ndarray, n: int) -> np.ndarray:
    """64-bit hashes of every run of `n` consecutive values (n up to 5)."""
    count = max(len(values) - n + 1, 0)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total += values[k:k + count].astype(np.uint64) * _MULTIPLIERS[k]
    return mix(total + np.uint64(n))


def map_texts(df: DataFrame, text: str, fields: T.StructType,
              work: Callable[[pa.RecordBatch], dict[str, pa.Array | np.ndarray | list]],
              keep: list[str] | None = None) -> DataFrame:
    """Append columns computed from each row's whole text, slice by slice.

    `work` gets a slice of rows and returns one value per row for each of
    `fields`. The result has the columns `keep` (all, by default) and then
    `fields`; a kept column whose name a new field takes is replaced by it.
    """
    new = {f.name.lower() for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in new]
    carried = kept if text in kept else [*kept, text]
    schema = T.StructType([*(df.schema[c] for c in kept), *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = None
        for batch in batches:
            for part in slices(batch, text):
                made = work(part)
                types = types or [_arrow_type(f.dataType) for f in fields]
                columns = [part[c] for c in kept]
                columns += [pa.array(made[f.name], type=t) for f, t in zip(fields, types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)
        pa.default_memory_pool().release_unused()  # a worker outlives its task

    return df.select(*(df[c] for c in carried)).mapInArrow(run, schema)


def _arrow_type(kind: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)


def fold(key: str, folds: int) -> Column:
    """A row's fold, 0 to `folds` - 1, from the CRC-32 of its key as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIERS[0])


def ascii_lower(data: np.ndarray) -> np.ndarray:
    """The same bytes with A-Z in lower case; all other characters stay as they are."""
    return data + np.where((data >= 65) & (data <= 90), np.uint8(32), np.uint8(0))


def word_hashes(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray,
                prefix: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of the texts, and n + 1 offsets of each text's words.

    Words are the longest runs of bytes for which the 256-entry table
    `separators` is false. With `prefix`, only so many leading bytes of a word
    are hashed.
    """
    inside = ~separators[data]
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    edges = offsets[:-1][offsets[:-1] < len(data)]
    before[edges] = False  # a word ends with its text
    starts = np.flatnonzero(inside & ~before)
    per_text = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), per_text
    letters = data[inside]
    first = (np.cumsum(inside) - 1)[starts]
    lengths = np.diff(np.append(first, len(letters)))
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    weights = mix(np.arange(1, int(lengths.max()) + 1, dtype=np.uint64) * _MULTIPLIERS[1]) | np.uint64(1)
    values = _BYTE_CODES[letters] * weights[place]
    if prefix is not None:
        values[place >= prefix] = 0
        lengths = np.minimum(lengths, prefix)
    return mix(np.add.reduceat(values, first) + lengths.astype(np.uint64)), per_text
