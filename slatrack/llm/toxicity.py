"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on ordinary text and one on the
wording that toxic texts have and ordinary ones lack. A window that shrinks
further once the toxic dictionary is at hand speaks for toxicity. Savings
beyond what ordinary windows reach are summed over the whole text and turned
into a probability by thresholds calibrated on texts that the dictionaries
had not seen.

Byte-wise compression of a short word saves less than zstandard's own
overhead. Each word is therefore written as two 8-byte codes, a hash of the
word and one of its first letters: a match is then a whole word or stem and
worth several bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slatrack.llm.sampling import bounded_sample
from slatrack.llm.text import ascii_lower, fold, map_texts, slices, utf8, word_hashes

_LETTERS = np.zeros(256, bool)
_LETTERS[ord("a"):ord("z") + 1] = True
_LETTERS[128:] = True


@dataclass(frozen=True)
class ToxicityParams:
    """`max_toxic`, `max_ordinary`: bounds of the labelled training samples.
    `stem`: leading bytes in a word's second code. `window`: words in a window.
    `noise`: bytes a window may save by chance. `dictionary_bytes`: size of the
    ordinary dictionary; the toxic one is at most half as large. `min_texts`,
    `min_ratio`: toxic wording occurs in so many toxic texts, and so many times
    more often than in ordinary ones. `level`: compression level."""

    max_toxic: int = 2_500
    max_ordinary: int = 7_500
    stem: int = 5
    window: int = 12
    noise: int = 1
    dictionary_bytes: int = 32_768
    min_texts: int = 4
    min_ratio: float = 8.0
    level: int = 3


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionaries' content and the calibration's coefficients."""

    ordinary: bytes
    toxic: bytes
    coefficients: np.ndarray
    params: ToxicityParams


def word_codes(texts: pa.Array, stem: int) -> list[np.ndarray]:
    """Per text, two codes for each of its words, in order."""
    data, offsets = utf8(texts)
    data = ascii_lower(data)
    whole, at = word_hashes(data, offsets, ~_LETTERS)
    codes = np.empty(2 * len(whole), np.uint64)
    codes[::2] = whole
    codes[1::2] = word_hashes(data, offsets, ~_LETTERS, prefix=stem)[0] + np.uint64(1)
    return [codes[2 * lo:2 * hi] for lo, hi in zip(at[:-1], at[1:], strict=True)]


def _dictionary(size: int, samples: list[bytes]) -> bytes:
    """A trained dictionary, or the samples themselves where they are too few to train on."""
    joined = b"".join(dict.fromkeys(samples))
    if len(joined) <= size:
        return joined
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return joined[-size:]


def _train_dictionaries(toxic: list[np.ndarray], ordinary: list[np.ndarray],
                        params: ToxicityParams) -> tuple[bytes, bytes]:
    def texts_with(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        distinct = [np.unique(t) for t in texts] or [np.zeros(0, np.uint64)]
        return np.unique(np.concatenate(distinct), return_counts=True)

    codes, among = texts_with(toxic)
    known, others = texts_with(ordinary)
    at = np.minimum(np.searchsorted(known, codes), max(len(known) - 1, 0))
    elsewhere = np.where(known[at] == codes, others[at], 0) if len(known) else np.zeros(len(codes))
    ratio = ((among + 0.5) / (len(toxic) + 1)) / ((elsewhere + 0.5) / (len(ordinary) + 1))
    own = codes[(among >= min(params.min_texts, max(2, len(toxic) // 20))) & (ratio > params.min_ratio)]
    wording = [t[np.isin(t, own)].tobytes() for t in toxic]
    size = min(max(1024, 10 * len(own)), params.dictionary_bytes // 2)
    width = 2 * params.window
    every = max(1, sum(len(t) for t in ordinary) // width // 60_000)
    windows = [t[i:i + width].tobytes() for t in ordinary for i in range(0, len(t), width * every)]
    return (_dictionary(params.dictionary_bytes, windows),
            _dictionary(size, [w for w in wording if w]))


class _Scorer:
    """Compresses windows with the ordinary dictionary alone and with both."""

    def __init__(self, ordinary: bytes, toxic: bytes, params: ToxicityParams):
        self.params = params
        self.alone = self._compressor(ordinary, params.level)
        self.both = self._compressor(toxic + ordinary, params.level)

    @staticmethod
    def _compressor(content: bytes, level: int) -> zstandard.ZstdCompressor:
        # Eight zero bytes stand for an empty dictionary, which zstandard refuses.
        held = zstandard.ZstdCompressionDict(content or bytes(8),
                                             dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        held.precompute_compress(level=level)
        return zstandard.ZstdCompressor(dict_data=held, write_content_size=False,
                                        write_checksum=False, write_dict_id=False)

    def features(self, codes: np.ndarray) -> list[float]:
        """Summed savings and length of a text, on log scales."""
        data, width = codes.tobytes(), 16 * self.params.window
        alone, both, noise = self.alone.compress, self.both.compress, self.params.noise
        saved = 0
        for i in range(0, len(data), width):
            window = data[i:i + width]
            gain = len(alone(window)) - len(both(window)) - noise
            if gain > 0:
                saved += gain
        return [1.0, float(np.log1p(saved)), float(np.log1p(len(codes))),
                float(saved > 0), float(saved / (len(codes) + 8))]


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weighted logistic regression by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = _sigmoid(x @ w)
        slope = x.T @ (weight * (p - y)) + ridge * w
        curve = (x * (weight * p * (1 - p) + 1e-9)[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
    return w


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                 label: str = "toxic", params: ToxicityParams = ToxicityParams()) -> ToxicityModel:
    """Learn from the rows of `docs` that `labels` marks as toxic (1) or ordinary (0).

    The thresholds are calibrated crosswise: each half of the sample is scored
    with dictionaries trained on the other half. Each class keeps its weight
    among all labelled rows. Without labelled rows of both classes, every text
    scores the share of toxic ones (0 if there are no labels).
    """
    marked = (labels.select(F.col(key), F.col(label).cast("int").alias("label"))
              .where("label in (0, 1)").join(docs.select(key), key, "left_semi"))
    totals = {r["label"]: r["count"] for r in marked.groupBy("label").count().collect()}
    chosen = [bounded_sample(marked.where(F.col("label") == k), key, bound, seed=3 + k)
              for k, bound in ((0, params.max_ordinary), (1, params.max_toxic))]
    # The sample is bounded, so its keys can be broadcast to the texts.
    rows = (docs.select(key, text).join(F.broadcast(chosen[0].union(chosen[1])), key)
            .select("label", F.col(text).alias("text"), fold(key, 2).alias("half"))
            .dropna().toArrow())
    y = np.asarray(rows["label"], dtype=np.int64)
    if not 0 < y.sum() < len(y):
        share = totals.get(1, 0) / max(sum(totals.values()), 1)
        bias = float(np.log(max(share, 1e-6) / max(1 - share, 1e-6)))
        return ToxicityModel(b"", b"", np.array([bias, 0, 0, 0, 0]), params)
    half = np.asarray(rows["half"], dtype=np.int64)
    codes = [c for batch in rows.to_batches() for part in slices(batch, "text")
             for c in word_codes(part["text"], params.stem)]

    def dictionaries(keep: np.ndarray) -> tuple[bytes, bytes]:
        return _train_dictionaries([codes[i] for i in np.flatnonzero(keep & (y == 1))],
                                   [codes[i] for i in np.flatnonzero(keep & (y == 0))], params)

    features = np.zeros((len(y), 5))
    for k in (0, 1):
        scorer = _Scorer(*dictionaries(half != k), params)
        for i in np.flatnonzero(half == k):
            features[i] = scorer.features(codes[i])
    weight = np.where(y == 1, totals[1] / y.sum(), totals[0] / (len(y) - y.sum()))
    ordinary, toxic = dictionaries(np.ones(len(y), bool))
    return ToxicityModel(ordinary, toxic, _logistic(features, y, weight), params)


def predict_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text",
                     keep: list[str] | None = None) -> DataFrame:
    """Append `score`, the probability that a text is toxic, and `predicted` (score >= 0.5).

    Null and empty texts have no windows and get the score of a text without
    savings. Columns already named `score` or `predicted` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    held: list[_Scorer] = []

    def work(part: pa.RecordBatch) -> dict[str, np.ndarray]:
        model = shared.value
        if not held:
            held.append(_Scorer(model.ordinary, model.toxic, model.params))
        features = np.array([held[0].features(c) for c in word_codes(part[text], model.params.stem)])
        score = _sigmoid(features @ model.coefficients)
        return {"score": score, "predicted": (score >= 0.5).astype(np.int32)}

    fields = T.StructType([T.StructField("score", T.DoubleType()),
                           T.StructField("predicted", T.IntegerType())])
    return map_texts(docs, text, fields, work, keep)
