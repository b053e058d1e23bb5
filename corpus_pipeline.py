"""From raw documents to training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents. All but the
last return the columns they were given, whatever their names. An empty table
passes through every stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatrack.llm import decontaminate, jaccard, language, packing, secrets
from slatrack.session import run_dir
from slatrack.sources.tables import read_table


def _beside(docs: DataFrame, made: set[str], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply `work`, which adds columns named as in `made`, without touching the caller's columns of these names."""
    away = {c: f"own_{c}" for c in docs.columns if c.lower() in made}
    return work(docs.withColumnsRenamed(away)).select(*(F.col(away.get(c, c)).alias(c) for c in docs.columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters, and those whose language is no more likely than all others together.

    A null text has no letters. Rows without a language teach nothing but are
    judged like all others. Repeated rows share their fate.
    """
    model = language.fit_languages(docs)
    known = (F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") > 0.5)
    return _beside(docs, {"lang_pred", "score"}, lambda d: language.predict_languages(d, model).where(known))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents that share 80 % of their 5-word shingles, directly or in a chain, keep the first.

    Of repeated rows one stays. Null texts and texts without words all stay.
    """
    return _beside(docs, {"n_shingles"}, jaccard.drop_near_duplicates)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text.

    Null texts stay. Repeated rows share their fate.
    """
    return decontaminate.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put a mark in place of every password, key and random string, and count the characters anew.

    No row is dropped. A null text stays null.
    """
    clean = secrets.redact(docs, secrets.fit_randomness(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2048 tokens, one row per piece.

    A null text is the closing token alone. Repeated rows are packed one by one.
    """
    return packing.pack_documents(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in `data_dir`."""
    docs = read_table(spark, data_dir, "documents")
    folder = run_dir(spark, "pipeline")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
