"""Secret scan: fixed patterns, and a battery of randomness tests for the rest.

Long unbroken strings are judged by how random they look. The encoding is
inferred from the characters used; within its alphabet, three tests follow:
chi-squared for uniformity, runs about the middle, and correlation of
neighbours. Their combined departure from randomness is compared with that of
ordinary wording of the same length, taken from all documents, and the limit
of each length is set so that only a small share of the strings reported over
the whole corpus is expected to be ordinary.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slatrack.llm.text import map_texts, slices

KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                     r"([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE)
_ASSIGNED_WORDS = ("password", "passwd", "secret", "token", "key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_WORD = re.compile(r"\b[A-Za-z]+\b")

_DIGITS, _LOWER, _UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Alphabets of the encodings, smallest first: a string belongs to the first that holds it.
ENCODINGS = (_DIGITS, _DIGITS + "abcdef", _DIGITS + "ABCDEF", _LOWER, _UPPER, _UPPER + "234567",
             _DIGITS + _LOWER, _DIGITS + _UPPER, _UPPER + _LOWER, _UPPER + _LOWER + _DIGITS,
             _UPPER + _LOWER + _DIGITS + "+/", _UPPER + _LOWER + _DIGITS + "-_",
             _UPPER + _LOWER + _DIGITS + "+/-_=")
# _PLACES[e, c]: place of the ASCII character c in encoding e. _HOLDERS[c]: a bit for each encoding that has c.
_PLACES = np.zeros((len(ENCODINGS), 128), np.int32)
_HOLDERS = np.zeros(128, np.int32)
for _e, _alphabet in enumerate(ENCODINGS):
    _codes = np.frombuffer(_alphabet.encode(), np.uint8)
    _PLACES[_e, _codes] = np.arange(len(_codes))
    _HOLDERS[_codes] |= 1 << _e


@dataclass(frozen=True)
class SecretParams:
    """`min_length`: shortest string that is tested. `false_share`: expected
    share of ordinary strings among those reported. `max_length`: longer
    strings count as of this length class."""

    min_length: int = 20
    max_length: int = 1024
    false_share: float = 0.01


@dataclass(frozen=True)
class RandomnessModel:
    """For each length class, the largest departure at which a string counts as random."""

    limits: dict[int, float]
    params: SecretParams


def departure(string: str) -> float:
    """How far a string departs from randomness, on a log scale (0: not at all)."""
    return float(departures(np.frombuffer(string.encode("ascii"), np.uint8)[None])[0])


def departures(strings: np.ndarray) -> np.ndarray:
    """The departure of each row of ASCII codes, all of one length and from the largest encoding."""
    held = np.bitwise_and.reduce(_HOLDERS[strings], axis=1)
    result = np.zeros(len(strings))
    for e, alphabet in enumerate(ENCODINGS):
        first = (held & -held) == 1 << e
        if first.any():
            result[first] = _departures_within(_PLACES[e][strings[first]], len(alphabet))
    return result


def _departures_within(at: np.ndarray, size: int) -> np.ndarray:
    """The same for rows of places in an alphabet of `size` characters."""
    m, n = at.shape
    counts = np.bincount((at + size * np.arange(m)[:, None]).ravel(), minlength=m * size).reshape(m, size)
    chi = size / n * (counts * counts).sum(axis=1) - n
    uniform = np.maximum(0.0, (chi - (size - 1)) / math.sqrt(2 * (size - 1) * (n - 1) / n))
    high = 2 * at >= size
    up = high.sum(axis=1)
    runs = 1 + (high[:, 1:] != high[:, :-1]).sum(axis=1)
    expected = 1 + 2 * up * (n - up) / n
    spread = (expected - 1) * (expected - 2) / (n - 1)
    runs_z = np.where((up > 0) & (up < n), (runs - expected) / np.sqrt(np.maximum(spread, 0.1)), math.sqrt(n))
    off = at - at.mean(axis=1, keepdims=True)
    total = np.einsum("ij,ij->i", off, off)
    shared = np.einsum("ij,ij->i", off[:, 1:], off[:, :-1])
    varied = (at != at[:, :1]).any(axis=1)
    serial_z = np.where(varied, shared / np.where(varied, total, 1), 1) * math.sqrt(n)
    return np.log1p(uniform ** 2 + runs_z ** 2 + serial_z ** 2)


def _length_class(n: int, params: SecretParams) -> int:
    """Lengths within about a fifth of each other share a class."""
    return int(4 * math.log2(min(n, params.max_length)))


def _fixed(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the fixed patterns match, in order."""
    found = []
    lowered = text.lower()
    if any(w in lowered for w in _ASSIGNED_WORDS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m.group(2)) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m.group()) >= 16]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def _candidates(text: str, fixed: list[tuple[int, int, int]], params: SecretParams) -> Iterator[tuple[int, int]]:
    """Start and end of the unbroken strings to test: what the fixed matches leave of them, if long enough."""
    passed = 0  # fixed matches that end before the current string
    for m in re.finditer(r"[A-Za-z0-9+/_=-]{%d,}" % params.min_length, text):
        start = m.start()
        while passed < len(fixed) and fixed[passed][2] <= start:
            passed += 1
        for a, _, b in islice(fixed, passed, None):
            if a >= m.end():
                break
            if a - start >= params.min_length:
                yield start, a
            start = max(start, b)
        if m.end() - start >= params.min_length:
            yield start, m.end()


def _ordinary(texts: list[str], lengths: range) -> Iterator[np.ndarray]:
    """Ordinary wording without spaces: for each length, the letters of every text in consecutive runs.

    Each run is a row of ASCII codes. Words of `lengths.start` letters or more
    may be secrets themselves and are left out.
    """
    joined = ["".join([w for w in _WORD.findall(t) if len(w) < lengths.start]) for t in texts]
    letters = np.frombuffer("".join(joined).encode("ascii"), np.uint8)
    sizes = np.array([len(j) for j in joined], np.int64)
    begins = np.cumsum(sizes) - sizes
    for n in lengths:
        runs = sizes // n
        nth = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
        starts = np.repeat(begins, runs) + n * nth
        for i in range(0, len(starts), 8192):  # about a megabyte, also of a very long text
            yield letters[starts[i:i + 8192, None] + np.arange(n)]


def fit_randomness(docs: DataFrame, text: str = "text",
                   params: SecretParams = SecretParams()) -> RandomnessModel:
    """Set the limits from every text: ordinary wording against the strings found.

    What reaches the driver is a count for each length class and step of
    departure, bounded by their number. Without texts there are no limits and
    nothing counts as random.
    """
    lengths = range(params.min_length, 8 * params.min_length + 1, params.min_length)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[tuple[bool, int, int]] = Counter()
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part["text"].to_pylist()
                for value in texts:
                    for start, end in _candidates(value, _fixed(value), params):
                        s = value[start:end]
                        found[True, _length_class(len(s), params), round(20 * departure(s))] += 1
                for runs in _ordinary(texts, lengths):
                    steps, times = np.unique(np.rint(20 * departures(runs)).astype(int), return_counts=True)
                    for step, n in zip(steps.tolist(), times.tolist(), strict=True):
                        found[False, _length_class(runs.shape[1], params), step] += n
        rows = [(*k, n) for k, n in found.items()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], t) for i, t in enumerate(
                (pa.bool_(), pa.int32(), pa.int32(), pa.int64()))],
            names=["candidate", "length", "step", "n"])

    rows = (docs.select(F.col(text).alias("text")).dropna()
            .mapInArrow(count, "candidate boolean, length int, step int, n bigint")
            .groupBy("candidate", "length", "step").agg(F.sum("n").alias("n")).collect())
    ordinary = _normal_fits([(r["length"], r["step"] / 20, r["n"]) for r in rows if not r["candidate"]])
    if not ordinary:
        return RandomnessModel({}, params)

    def of(length: int) -> NormalDist:
        return ordinary[min(ordinary, key=lambda k: abs(k - length))]

    tests = sorted((of(r["length"]).cdf(r["step"] / 20), r["n"]) for r in rows if r["candidate"])
    total, seen, cut = sum(n for _, n in tests), 0, 0.0
    for p, n in tests:  # reported while the false finds to expect stay within their share
        seen += n
        if p * total <= params.false_share * seen:
            cut = params.false_share * seen / total
    if not cut:
        return RandomnessModel({}, params)
    return RandomnessModel({n: of(n).inv_cdf(cut) for n in {r["length"] for r in rows if r["candidate"]}}, params)


def _normal_fits(rows: list[tuple[int, float, int]]) -> dict[int, NormalDist]:
    """Per length class, the normal distribution with the mean and spread of its values."""
    fits = {}
    for length in {r[0] for r in rows}:
        own = [(v, n) for k, v, n in rows if k == length]
        total = sum(n for _, n in own)
        mean = sum(v * n for v, n in own) / total
        variance = sum(n * (v - mean) ** 2 for v, n in own) / total
        if total > 1:
            fits[length] = NormalDist(mean, max(math.sqrt(variance), 0.2))
    return fits


def spans(text: str | None, model: RandomnessModel) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every secret, in order; `kind` is a place in `KINDS`."""
    if not text:
        return []
    fixed = _fixed(text)
    found = list(fixed)
    for start, end in _candidates(text, fixed, model.params):
        limit = model.limits.get(_length_class(end - start, model.params))
        if limit is not None and departure(text[start:end]) <= limit:
            found.append((start, 3, end))
    return sorted(found)


def find_secrets(docs: DataFrame, model: RandomnessModel, text: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """Append `secrets`, the kind, start and end (in characters, end exclusive) of each.

    They are ordered by start, then by kind. A null or empty text has none.
    What a pattern matches is not reported again as random, but the rest of the
    same unbroken string may be.
    """
    one = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                        T.StructField("end", T.LongType())])

    def work(part: pa.RecordBatch) -> dict[str, list]:
        return {"secrets": [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans(t, model)]
                            for t in part[text].to_pylist()]}

    return map_texts(docs, text, T.StructType([T.StructField("secrets", T.ArrayType(one))]), work, keep)


def redact(docs: DataFrame, model: RandomnessModel, text: str = "text",
           mark: str = "[secret]") -> DataFrame:
    """The same rows with `mark` in place of each secret; overlapping ones are replaced together."""
    def clean(value: str | None) -> str | None:
        parts, done = [], 0
        for start, _, end in spans(value, model):
            if start >= done:
                parts += [value[done:start], mark]
            done = max(done, end)
        return "".join([*parts, value[done:]]) if parts else value

    fields = T.StructType([T.StructField(text, T.StringType())])
    made = map_texts(docs, text, fields,
                     lambda part: {text: [clean(t) for t in part[text].to_pylist()]})
    return made.select(*docs.columns)
