"""Benchmark decontamination by winnowing, in DataFrame functions only.

Every sliding window of `span` words contains `span - gram + 1` word n-grams;
the one with the smallest hash is the window's fingerprint. A benchmark item
and a document that share a window pick the same n-gram in it, so joining
fingerprints finds every shared window and posts only about a quarter of the
n-grams. Each hit fixes how item and document line up; it is then extended by
comparing their words along that alignment, so hashes decide nothing.

Arrays are exploded with the outer generators and filtered afterwards: a filter
on an array's size would be pushed below the columns that build the array and
compute them once more for each use.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatrack.session import run_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Everything in ASCII but digits and letters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class SpanParams:
    """`span`: words in a window. `gram`: words in a fingerprinted n-gram.
    `max_broadcast`: fingerprints of the benchmark up to which they are
    broadcast; more are joined by a shuffle."""

    span: int = 13
    gram: int = 8
    max_broadcast: int = 200_000


def words(text: Column) -> Column:
    """Lower-case words: runs of digits, ASCII letters and all non-ASCII characters.

    Only A-Z is lowered. A null text has no words.
    """
    plain = F.octet_length(text) == F.char_length(text)
    lowered = F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.coalesce(F.array_remove(F.split(lowered, SEPARATORS), ""), F.array().cast("array<string>"))


def _places(count: Column) -> Column:
    """0 to count - 1; empty if count is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))


def window_minima(df: DataFrame, gram: int, width: int, into: str = "minima") -> DataFrame:
    """Add `grams`, hashes of each `gram` words in `hashes`, and the smallest of each `width` of them.

    A gram's three lowest bits are its position modulo 8, so that a minimum
    tells where in its window (of at most 8 grams) it stands.
    """
    h, g = F.col("hashes"), F.col("grams")
    return (df.withColumn("grams", F.transform(
                _places(F.size(h) - (gram - 1)),
                lambda i: F.xxhash64(*(h[i + k] for k in range(gram)))
                .bitwiseAND(F.lit(-8)).bitwiseOR(i.bitwiseAND(F.lit(7)).cast("long"))))
            .withColumn(into, g if width == 1 else F.transform(
                _places(F.size(g) - (width - 1)),
                lambda i: F.least(*(g[i + k] for k in range(width))))))


def _hashed(df: DataFrame) -> DataFrame:
    return df.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w))).drop("words")


def _item_posts(items: DataFrame, gram: int, width: int) -> DataFrame:
    """fingerprint, item, place, length: every place in an item that holds a window's minimum.

    Where equal n-grams tie within a window, all of their places are posted,
    so that a document may have picked any of them.
    """
    windows = window_minima(_hashed(items), gram, width).select(
        "item", "length", "grams", F.posexplode_outer("minima").alias("at", "minimum"))
    same = F.shiftright("minimum", 3)
    places = F.filter(F.sequence(F.col("at"), F.col("at") + (width - 1)),
                      lambda i: F.shiftright(F.col("grams")[i], 3) == same)
    return windows.select(same.alias("fingerprint"), "item", "length",
                          F.explode_outer(places).alias("place")).where("place is not null").distinct()


def _alignments(docs: DataFrame, items: DataFrame, params: SpanParams) -> DataFrame:
    """key, n_words, hit: how a document and an item line up at shared fingerprints.

    Each document also has at least one row, its first, with or without a hit.
    An item shorter than `span` is one window and one n-gram. Documents are read
    once, for n-grams of every length that items need.
    """
    short = [r["length"] for r in items.where(F.col("length") < params.span)
             .select("length").distinct().orderBy("length").collect()]  # fewer than `span` values
    posts = _item_posts(items.where(F.col("length") >= params.span), params.gram, params.span - params.gram + 1)
    minima = window_minima(_hashed(docs), params.gram, params.span - params.gram + 1)
    for n in short:
        posts = posts.union(_item_posts(items.where(F.col("length") == n), n, 1))
        minima = window_minima(minima, n, 1, f"minima_{n}")
    if posts.count() <= params.max_broadcast:
        posts = F.broadcast(posts)
    m, at = F.col("minimum"), F.col("at")
    picked = (minima.select("key", "n_words", F.explode(F.array("minima", *(f"minima_{n}" for n in short))).alias("minima"))
              .select("key", "n_words", F.posexplode_outer("minima").alias("at", "minimum"))
              .select("key", "n_words", "at", F.shiftright(m, 3).alias("fingerprint"),
                      (at + F.pmod(m.bitwiseAND(F.lit(7)).cast("int") - at, F.lit(8))).alias("stands")))
    return (picked.join(posts, "fingerprint", "left")
            .where("item is not null or at is null or at = 0")
            .select("key", "n_words", F.when(F.col("item").isNotNull(), F.struct(
                "item", "length", (F.col("stands") - F.col("place")).alias("shift"))).alias("hit")))


def find_benchmark_spans(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id",
                         text: str = "text", item_key: str = "item_id", item_text: str = "text",
                         params: SpanParams = SpanParams()) -> DataFrame:
    """Per document, how many of its words lie in text shared with the benchmark.

    A window is `span` consecutive words of an item; an item with fewer words
    is one window. Returns `key`, n_words, n_hit (words inside any occurrence
    of a window) and items (the sorted ids, as text, of the items whose windows
    occur). Null and empty texts have no words; empty items match nothing.
    Every row of `docs` has its own row in the result, also where keys are
    repeated or null. Repeated items count once, and an item without an id is
    searched for but not listed.
    """
    texts = docs.select(F.col(key).alias("id"), F.coalesce(_digest(text), F.lit("")).alias("digest"), text)
    found = _spans_by_text(texts, benchmark, text, item_key, item_text, params).withColumnRenamed("digest", "found")
    return texts.join(found, F.col("digest") == F.col("found")).select(
        F.col("id").alias(key), "n_words", "n_hit", "items")


def _digest(text: str) -> Column:
    """What tells texts apart: their SHA-1 digest."""
    return F.sha1(F.col(text).cast("binary"))


def _spans_by_text(docs: DataFrame, benchmark: DataFrame, text: str, item_key: str, item_text: str,
                   params: SpanParams) -> DataFrame:
    """digest, n_words, n_hit, items: one row for each different text of `docs`, which has a `digest`."""
    tokens = docs.select(F.col("digest").alias("key"), words(F.col(text)).alias("words"))
    counted = tokens.select("key", "words", F.size("words").alias("n_words"))
    items = (benchmark.select(F.col(item_key).cast("string").alias("item_id"),
                              words(F.col(item_text)).alias("words")).distinct()
             .withColumn("item", F.xxhash64("item_id", "words"))
             .withColumn("length", F.size("words")).where("length > 0"))
    found = (_alignments(counted, items.select("item", "length", "words"), params)
             .groupBy("key").agg(F.max("n_words").alias("n_words"), F.collect_set("hit").alias("hits")))
    # Written, as it is read both for the hits and for the result.
    folder = run_dir(docs.sparkSession, "alignments")
    found.write.parquet(folder)
    per_doc = docs.sparkSession.read.parquet(folder)
    covered = _extend(tokens, per_doc.where(F.size("hits") > 0).select("key", "hits"), items, params)
    return (per_doc.alias("d").join(covered.alias("c"), F.expr("d.key <=> c.key"), "left")
            .select(F.col("d.key").alias("digest"), F.col("n_words").cast("long").alias("n_words"),
                    F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def _extend(tokens: DataFrame, hits: DataFrame, items: DataFrame, params: SpanParams) -> DataFrame:
    """key, n_hit, items: compare words along each alignment and keep whole windows."""
    shift, length = F.col("hit.shift"), F.col("hit.length")
    begin = F.greatest(shift, F.lit(0))
    lined = (tokens.alias("t").join(hits.alias("h"), F.expr("t.key <=> h.key"))
             .select("t.key", "words", F.explode("hits").alias("hit"))
             .select("key", "hit.item", begin.alias("begin"), (begin - shift).alias("skipped"),
                     F.slice("words", begin + 1, length + shift - begin).alias("part")))
    part, whole, same = F.col("part"), F.col("words"), F.col("same")
    span = F.least(F.col("length"), F.lit(params.span))
    compared = (lined.join(items, "item")
                .withColumn("same", F.transform(part, lambda w, i: w == whole[i + F.col("skipped")]))
                .withColumn("starts", F.filter(
                    _places(F.size(same) - (span - 1)),
                    lambda i: ~F.array_contains(F.slice(same, i + 1, span), False))))
    places = F.array_distinct(F.flatten(F.transform(
        "starts", lambda i: F.sequence(F.col("begin") + i, F.col("begin") + i + span - 1))))
    return (compared.select("key", "item_id", F.explode_outer(places).alias("place"))
            .where("place is not null")
            .groupBy("key").agg(F.count_distinct("place").alias("n_hit"),
                                F.array_sort(F.collect_set("item_id")).alias("items")))


def contaminated(n_hit: Column, n_words: Column, share: int = 20) -> Column:
    """Whether at least one in `share` words, and one word at all, is benchmark text."""
    return (n_hit > 0) & (n_hit * share >= n_words)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                      params: SpanParams = SpanParams()) -> DataFrame:
    """The rows of `docs` whose text is not contaminated; those without a text stay.

    Texts are told apart by their SHA-1 digest, so repeated or missing ids do
    not matter.
    """
    digest = _digest(text)
    found = _spans_by_text(docs.select(digest.alias("digest"), text).dropna(), benchmark, text,
                           "item_id", "text", params)
    bad = found.where(contaminated(F.col("n_hit"), F.col("n_words"))).select("digest")
    return docs.join(bad, digest == bad["digest"], "left_anti")
