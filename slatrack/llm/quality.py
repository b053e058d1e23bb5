"""Quality classifier: positive-unlabelled learning with a non-negative risk.

Trusted good documents are the positives; ordinary web text, good and bad,
is the unlabelled side. The share of good text in it (the class prior) is
estimated first. The classifier minimises the non-negative unbiased risk

    prior * R(positives, +1) + max(0, R(unlabelled, -1) - prior * R(positives, -1))

over an additive model of text measures, each cut at its quantiles.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slatrack.llm.sampling import bounded_sample
from slatrack.llm.text import map_texts

MEASURES = (
    "log_length", "letters", "capitals", "digits", "symbols", "breaks", "word_length",
    "distinct_words", "top_word", "repeated_next", "bare_symbols", "symbol_endings",
    "distinct_endings", "distinct_lines", "long_words",
)


@dataclass(frozen=True)
class QualityParams:
    """`max_positives`, `max_unlabelled`: bounds of the training samples.
    `bins`: quantile bins of each measure. `steps`, `rate`, `decay`: of the
    gradient descent."""

    max_positives: int = 20_000
    max_unlabelled: int = 20_000
    bins: int = 16
    steps: int = 600
    rate: float = 0.05
    decay: float = 1e-4


@dataclass(frozen=True)
class QualityModel:
    """Bin edges of each measure, a weight for each bin, and the class prior."""

    edges: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float


def measure(text: str | None) -> list[float]:
    """The measures of one whole text; a null or empty text has zeros."""
    text = text or ""
    words = text.split()
    if not words:
        return [0.0] * len(MEASURES)
    size, n = len(text), len(words)
    counts = Counter(words)
    squeezed = "".join(words)
    letters = sum(map(str.isalpha, squeezed)) if not squeezed.isalpha() else len(squeezed)
    digits = sum(map(squeezed.count, "0123456789"))
    capitals = len(squeezed) - sum(map(str.__eq__, squeezed, squeezed.lower())) \
        if len(squeezed) == len(squeezed.lower()) else 0
    endings = Counter(w[-1] for w in words if not w[-1].isalnum())
    lines = [x for x in text.split("\n") if x.strip()]
    return [
        float(np.log1p(size)), letters / len(squeezed), capitals / len(squeezed),
        digits / len(squeezed), 1 - (letters + digits) / len(squeezed), len(lines) / n,
        len(squeezed) / n, len(counts) / n ** 0.8, max(counts.values()) / n,
        sum(map(str.__eq__, words, words[1:])) / n,
        sum(not w.isalnum() for w in words if len(w) == 1) / n, sum(endings.values()) / n,
        float(len(endings)) / n ** 0.5, len(set(lines)) / len(lines),
        sum(len(w) > 25 for w in words) / n,
    ]


def measures(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append `measures`, an array with one double for each name in `MEASURES`."""
    fields = T.StructType([T.StructField("measures", T.ArrayType(T.DoubleType()))])
    return map_texts(docs, text, fields,
                     lambda part: {"measures": [measure(t) for t in part[text].to_pylist()]}, keep)


def _bins(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """For each row and measure, the index of its bin's weight."""
    width = edges.shape[1] + 1
    return np.stack([np.searchsorted(edges[k], values[:, k], side="right") + k * width
                     for k in range(len(edges))], axis=1)


def train(positives: np.ndarray, unlabelled: np.ndarray, prior: float,
          params: QualityParams = QualityParams()) -> QualityModel:
    """Minimise the non-negative risk by gradient descent with the logistic loss.

    Whenever the estimated risk on bad text turns negative, that part is
    fitting noise, and the step goes against it instead.
    """
    pool = np.concatenate([positives, unlabelled])
    edges = np.quantile(pool, np.linspace(0, 1, params.bins + 1)[1:-1], axis=0).T
    p, u = _bins(positives, edges), _bins(unlabelled, edges)
    size = edges.shape[0] * (edges.shape[1] + 1)
    weights, bias = np.zeros(size), float(np.log(prior / (1 - prior)))
    first, second = np.zeros(size + 1), np.zeros(size + 1)

    def sums(rows: np.ndarray, slope: np.ndarray) -> np.ndarray:
        each = np.repeat(slope / len(rows), rows.shape[1])
        return np.append(np.bincount(rows.ravel(), each, size), slope.mean())

    for step in range(1, params.steps + 1):
        at_p, at_u = weights[p].sum(axis=1) + bias, weights[u].sum(axis=1) + bias
        good_p, good_u = _sigmoid(at_p), _sigmoid(at_u)
        bad_risk = np.logaddexp(0, at_u).mean() - prior * np.logaddexp(0, at_p).mean()
        bad_slope = sums(u, good_u) - prior * sums(p, good_p)
        slope = prior * sums(p, good_p - 1) + bad_slope if bad_risk >= 0 else -bad_slope
        slope[:-1] += params.decay * weights
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope ** 2
        move = params.rate * (first / (1 - 0.9 ** step)) / (
            np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return QualityModel(edges, weights, float(bias), prior)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                label: str = "quality", params: QualityParams = QualityParams()) -> QualityModel:
    """Learn from `docs`, of which `labels` marks some as good (1) or bad (0).

    Bad labels serve only to estimate the class prior: the good share among
    labelled rows, kept within 0.05 and 0.95. Rows without a label are
    unlabelled text. Without positives or without any text, the model scores
    every text with the prior alone.
    """
    marked = labels.select(F.col(key), F.col(label).alias("label")).where("label in (0, 1)").dropna()
    counts = marked.join(docs.select(key), key, "left_semi").agg(
        F.count("*").alias("n"), F.sum("label").alias("good")).first()
    prior = min(max((counts["good"] or 0) / counts["n"], 0.05), 0.95) if counts["n"] else 0.5
    texts = docs.select(key, text)
    # The sample of labels is bounded, so it can be broadcast to the texts.
    good = bounded_sample(marked.where("label = 1"), key, params.max_positives, seed=1)
    positives = _matrix(measures(texts.join(F.broadcast(good.select(key)), key, "left_semi"),
                                 text, [key]))
    unlabelled = _matrix(measures(bounded_sample(texts, key, params.max_unlabelled, seed=2),
                                  text, [key]))
    if not len(positives) or not len(unlabelled):
        return QualityModel(np.zeros((len(MEASURES), 0)), np.zeros(len(MEASURES)),
                            float(np.log(prior / (1 - prior))), prior)
    return train(positives, unlabelled, prior, params)


def _matrix(measured: DataFrame) -> np.ndarray:
    rows = measured.select("measures").toArrow()["measures"].combine_chunks()
    return np.asarray(rows.flatten()).reshape(len(rows), len(MEASURES))


def predict_quality(docs: DataFrame, model: QualityModel, text: str = "text",
                    keep: list[str] | None = None) -> DataFrame:
    """Append `score`, the probability that a text is good, and `predicted` (score >= 0.5).

    Null and empty texts are scored like any other, from measures of zero.
    Columns already named `score` or `predicted` are replaced.
    """
    def work(part: pa.RecordBatch) -> dict[str, np.ndarray]:
        values = np.array([measure(t) for t in part[text].to_pylist()]).reshape(-1, len(MEASURES))
        score = _sigmoid(model.weights[_bins(values, model.edges)].sum(axis=1) + model.bias)
        return {"score": score, "predicted": (score >= 0.5).astype(np.int32)}

    fields = T.StructType([T.StructField("score", T.DoubleType()),
                           T.StructField("predicted", T.IntegerType())])
    return map_texts(docs, text, fields, work, keep)
