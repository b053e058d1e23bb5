"""Queries that apply the training-text operators to a folder of tables.

Each takes (spark, data_dir), works on every row and every whole text of its
table, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slatrack.llm import (
    bestfit, decontaminate, filter_audit, jaccard, language, merkle, neighbours, packing, quality, secrets, toxicity, urls,
    warc,
)
from slatrack.llm.components import stored
from slatrack.llm.text import fold
from slatrack.session import run_dir
from slatrack.sources.tables import read_table

URL_RULES = [
    urls.Rule("allow", "com"), urls.Rule("block", "example.com", "/en/"),
    urls.Rule("allow", "www.example.com", "/en/"), urls.Rule("block", "net", "/es/"),
    urls.Rule("block", "net", "/fr/"),
]


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to.

    Documents are linked at 85 % of common 4-word shingles. Returns doc_id,
    n_shingles and component_id, the smallest doc_id of the group.
    """
    return jaccard.near_duplicates(read_table(spark, data_dir, "documents"),
                                   params=jaccard.JaccardParams(width=4, percent=85))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product.

    Returns query_id, rank, vec_id and score.
    """
    return neighbours.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones.

    Returns doc_id, held_out (true for documents that took no part in
    training), lang_pred and score.
    """
    docs = _with_holdout(spark, data_dir, folds=3, held=1, columns=("lang",))
    model = language.fit_languages(docs.where(~F.col("held_out")))
    return language.predict_languages(docs, model, keep=["doc_id", "held_out"])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good every document is, learned from labels of two thirds of the documents.

    Returns doc_id, held_out (true for documents whose labels took no part in
    training), score and predicted (1 for good).
    """
    docs = _with_holdout(spark, data_dir, folds=3, held=1)
    model = quality.fit_quality(docs.where(~F.col("held_out")), read_table(spark, data_dir, "labels"))
    return quality.predict_quality(docs, model, keep=["doc_id", "held_out"])


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from labels of four fifths of them.

    Returns doc_id, held_out (true for documents whose labels took no part in
    training), score and predicted (1 for toxic).
    """
    docs = _with_holdout(spark, data_dir, folds=5, held=0)
    model = toxicity.fit_toxicity(docs.where(~F.col("held_out")),
                                  read_table(spark, data_dir, "labels"))
    return toxicity.predict_toxicity(docs, model, keep=["doc_id", "held_out"])


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much benchmark text every document holds.

    Returns doc_id, n_words, n_hit (words in passages shared with the
    benchmark), n_items, items_sha256 (of the sorted item ids, comma-joined)
    and contaminated (at least a twentieth of the words).
    """
    found = decontaminate.find_benchmark_spans(read_table(spark, data_dir, "documents"),
                                               read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        decontaminate.contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its WARC archive holds it, written and read back.

    Returns page_id, payload_bytes, payload_digest, record_type (response or
    revisit) and refers_to (the page that holds a revisit's payload).
    """
    folder = run_dir(spark, "warc")
    warc.write_warc(read_table(spark, data_dir, "pages"), folder)
    return warc.read_warc(spark, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every page's URL is allowed or blocked, and by which rule.

    Returns page_id, host, path, rule (null if none fits) and verdict.
    """
    return urls.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES, keep=["page_id"])


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds secrets.

    Returns doc_id, the number of finds of each fixed pattern (n_assign,
    n_access, n_hex), base_sha256 (of those finds, as `kind:start:end` joined
    by commas) and spans (all finds, written alike).
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, secrets.fit_randomness(docs), keep=["doc_id"])

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    fixed = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")),
                        F.sha2(written(fixed).cast("binary"), 256).alias("base_sha256"),
                        written(F.col("secrets")).alias("spans"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens, packed into training sequences of 2048.

    Returns one row per piece: doc_id, start, length, ids_crc32 (of its ids),
    doc_tokens, sequence_id and offset.
    """
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A hash tree over all documents, and a check of documents whose line breaks were deleted.

    Half of the documents are altered after the manifest is made. Returns
    doc_id, leaf, subroot (of its source), root, proof_sha256 (of the sibling
    digests), folded_root (what the altered document and its proof lead to) and
    verified (whether that is the root).
    """
    docs = read_table(spark, data_dir, "documents")
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    altered = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0) & F.col("text").contains("\n")
    changed = merkle.leaf_digest(*(F.col(c) for c in fields[:-1]), F.replace("text", F.lit("\n"), F.lit("")))
    made = merkle.dataset_manifest(docs, fields, keep=["doc_id", F.when(altered, changed).alias("changed")])
    folded = merkle.fold_proof(F.coalesce("changed", "leaf"), F.col("proof"))
    return made.select("doc_id", "leaf", "subroot", "root",
                       F.sha2(merkle.proof_text(F.col("proof")), 256).alias("proof_sha256"),
                       folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five document filters remove from every source, in all 120 orders.

    Filters: A too few words, B repetitive, C many capitals, D symbols, E a copy
    of an earlier document. Returns part (the source), filter_order, step, kept,
    removed, redundant, unique_fails, good_lost and toxic_lost (removed documents
    of good quality, and toxic ones) and shapley.
    """
    text = F.coalesce("text", F.lit(""))
    failures = dict(zip("ABCD", filter_audit.text_failures(F.col("text")).values(), strict=True))
    docs = stored(read_table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), F.sha2(text, 256).alias("digest"),
        *(c.alias(name) for name, c in failures.items())))
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    judged = filter_audit.later_copy(docs, "doc_id", "digest", name="E").join(labels, "doc_id", "left")
    found = filter_audit.audit_filters(judged, "part", {name: F.col(name) for name in "ABCDE"},
                                       {"good": F.col("good"), "toxic": F.col("toxic")})
    return found.select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                        F.col("lost_good").alias("good_lost"), F.col("lost_toxic").alias("toxic_lost"), "shapley")


def best_fit_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens in as few training sequences of 1024 as possible, whole where they fit.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32 (of its
    ids), sequence_id and offset.
    """
    pieces = bestfit.pack_best_fit(read_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "sequence_id", "offset")


def _with_holdout(spark: SparkSession, data_dir: str, folds: int, held: int,
                  columns: tuple[str, ...] = ()) -> DataFrame:
    """Documents with `held_out`, true for those in fold `held`."""
    return read_table(spark, data_dir, "documents").select(
        "doc_id", "text", *columns,
        F.coalesce(fold("doc_id", folds) == held, F.lit(False)).alias("held_out"))
