"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts every n-gram of every training text inside the tasks that
read it; only the summed counts, at most languages x buckets numbers, reach
the driver. The log-probability matrix is broadcast, and a task scores a
slice of texts at once with NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slatrack.llm.text import code_points, gram_hashes, map_texts, slices

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageParams:
    """`orders`: n-gram lengths. `bits`: log2 of the buckets each length is
    hashed into. `smoothing`: added to every count. `max_languages`: more
    distinct labels than this are taken for a wrong column and refused."""

    orders: tuple[int, ...] = (1, 2, 3)
    bits: int = 13
    smoothing: float = 0.5
    max_languages: int = 1000


@dataclass(frozen=True)
class LanguageModel:
    """`log_likelihood[bucket, language]`, with one zero row at the end, and log priors."""

    languages: tuple[str, ...]
    log_likelihood: np.ndarray
    log_prior: np.ndarray
    params: LanguageParams


def _buckets(codes: np.ndarray, offsets: np.ndarray, params: LanguageParams
             ) -> Iterator[np.ndarray]:
    """Per n-gram length, the bucket of the n-gram that begins at each position.

    Positions whose n-gram would run past the end of its text get the bucket
    after the last one.
    """
    size = 1 << params.bits
    for k, n in enumerate(params.orders):
        out = np.full(len(codes), size * len(params.orders), np.int64)
        hashes = gram_hashes(codes, n)
        out[:len(hashes)] = (hashes >> np.uint64(64 - params.bits)).astype(np.int64) + k * size
        for back in range(1, n):
            ends = offsets[1:] - back
            out[ends[ends >= offsets[:-1]]] = size * len(params.orders)
        yield out


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang",
                  params: LanguageParams = LanguageParams()) -> LanguageModel:
    """Learn from every row with a text and a language.

    Rows with a null text or language are skipped. Without any such row the
    model knows no language and predicts `und` for everything.
    """
    width = (1 << params.bits) * len(params.orders) + 1
    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, "text"):
                codes, offsets = code_points([t.lower() for t in part["text"].to_pylist()])
                langs = np.array(part["lang"].to_pylist(), dtype=object)
                names, which = np.unique(langs, return_inverse=True)
                of = np.repeat(which, np.diff(offsets))
                sums = np.zeros(len(names) * width, np.int64)
                for bucket in _buckets(codes, offsets, params):
                    sums += np.bincount(of * width + bucket, minlength=len(sums))
                documents = np.bincount(which, minlength=len(names))
                for k, name in enumerate(names):
                    own = sums[k * width:(k + 1) * width]
                    own[-1] = documents[k]  # the last cell counts texts
                    totals[name] = totals.get(name, 0) + own
        for name, own in totals.items():
            at = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(at), pa.string()), pa.array(at.astype(np.int32)),
                 pa.array(own[at])], names=["lang", "bucket", "n"])

    counts = (rows.mapInArrow(count, "lang string, bucket int, n bigint")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
              .groupBy("lang").agg(F.collect_list("bucket").alias("buckets"),
                                   F.collect_list("n").alias("counts"))
              .limit(params.max_languages + 1).collect())
    if len(counts) > params.max_languages:
        raise ValueError(f"more than {params.max_languages} languages in column {lang!r}")
    counts.sort(key=lambda r: r["lang"])
    table = np.zeros((width, len(counts)))
    for k, row in enumerate(counts):
        table[row["buckets"], k] = row["counts"]
    texts = table[-1] if len(counts) else np.zeros(0)
    likelihood = np.zeros((width, len(counts)))
    size = 1 << params.bits
    for k in range(len(params.orders)):
        own = table[k * size:(k + 1) * size] + params.smoothing
        likelihood[k * size:(k + 1) * size] = np.log(own / own.sum(axis=0))
    prior = np.log((texts + 1) / (texts + 1).sum()) if len(texts) else texts
    return LanguageModel(tuple(r["lang"] for r in counts), likelihood, prior, params)


def predict_languages(docs: DataFrame, model: LanguageModel, text: str = "text",
                      keep: list[str] | None = None) -> DataFrame:
    """Append `lang_pred` and `score`, the posterior probability of that language.

    A text that is null or has no letter, or any text if the model knows no
    language, gets `und` with score 0. Ties go to the language that sorts
    first. Columns already named `lang_pred` or `score` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(part: pa.RecordBatch) -> dict[str, list]:
        model = shared.value
        texts = [(t or "").lower() for t in part[text].to_pylist()]
        if not model.languages:
            return {"lang_pred": [UNDETERMINED] * len(texts), "score": [0.0] * len(texts)}
        codes, offsets = code_points(texts)
        total = np.tile(model.log_prior, (len(texts), 1))
        filled = np.flatnonzero(np.diff(offsets))
        for bucket in _buckets(codes, offsets, model.params):
            if len(filled):
                for k in range(len(model.languages)):
                    values = model.log_likelihood[:, k][bucket]
                    total[filled, k] += np.add.reduceat(values, offsets[filled])
        best = total.argmax(axis=1)
        score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        lettered = [next((True for c in t if c.isalpha()), False) for t in texts]
        return {"lang_pred": [model.languages[b] if ok else UNDETERMINED
                              for b, ok in zip(best.tolist(), lettered, strict=True)],
                "score": np.where(lettered, score, 0.0)}

    fields = T.StructType([T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    return map_texts(docs, text, fields, work, keep)
