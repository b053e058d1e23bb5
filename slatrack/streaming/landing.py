"""Streaming jobs over landed shipment-row files.

The landing folder receives one or more Parquet files per landed load;
the file source takes new files oldest first, so rows arrive in landing
order. Every job keeps its progress in a checkpoint folder and resumes
from it after a stop or a failure:

* append jobs (prepared rows, deduplicated rows, quarantine) write to a
  Parquet file sink, which commits each micro-batch exactly once;
* aggregate jobs keep their state in the state store and publish the
  result through `VersionedTable`, whose versions are keyed by batch id;
* current lines are merged into a table by month of sale (`MonthlyLines`).

Re-sent copies of a sheet row share load id and row index. These keys stay in
the state store, so a load may land in any order and late without losing rows;
on a large table, let the store keep them on disk (the RocksDB provider).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from slatrack import config as cfg
from slatrack.config import AlertParams, SlaParams
from slatrack.functions.rounding import pct, ratio_pct
from slatrack.operators import audit, metrics
from slatrack.operators.lines import VERSION_COLUMNS
from slatrack.operators.prepare import RECORDED_COLUMNS, prepare_recorded
from slatrack.streaming.monthly import MonthlyLines
from slatrack.streaming.tables import VersionedTable

SHIPMENT_ROWS_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("load_id", T.LongType()),
     T.StructField("sheet_name", T.StringType()), T.StructField("row_idx", T.IntegerType()),
     T.StructField("landed_at", T.TimestampNTZType())]
    + [T.StructField(c, T.StringType()) for c in cfg.SHEET_COLUMNS])


def read_landing(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the shipment-row files of a landing folder (subfolders included)."""
    reader = (spark.readStream.schema(SHIPMENT_ROWS_SCHEMA)
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def drop_copies(rows: DataFrame) -> DataFrame:
    """Keep the first copy of each (load, sheet row), whenever the others land."""
    return rows.dropDuplicates(["load_id", "row_idx"])


def _run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def append_to_parquet(df: DataFrame, out_dir: str, checkpoint_dir: str, name: str) -> StreamingQuery:
    """Process everything available into an exactly-once Parquet sink, then stop."""
    q = (df.writeStream.format("parquet").outputMode("append")
         .option("path", out_dir).option("checkpointLocation", checkpoint_dir)
         .queryName(name).trigger(availableNow=True).start())
    return _run(q)


def publish_versions(df: DataFrame, table: VersionedTable, checkpoint_dir: str, name: str,
                     mode: str) -> StreamingQuery:
    """Write each micro-batch result as a table version keyed by batch id."""
    q = (df.writeStream.outputMode(mode).foreachBatch(table.write)
         .option("checkpointLocation", checkpoint_dir)
         .queryName(name).trigger(availableNow=True).start())
    return _run(q)


# --- jobs -----------------------------------------------------------------

def prepare_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                   core_keywords: Sequence[str], params: SlaParams = SlaParams(),
                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append the prepared form of each newly landed row, copies once."""
    rows = drop_copies(read_landing(spark, landing_dir, max_files_per_trigger))
    prepared = prepare_recorded(rows, core_keywords, params).select(*RECORDED_COLUMNS)
    return append_to_parquet(prepared, out_dir, checkpoint_dir, "prepare_stream")


def dedup_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each landed sheet row once, all columns unchanged."""
    rows = drop_copies(read_landing(spark, landing_dir, max_files_per_trigger))
    return append_to_parquet(rows, out_dir, checkpoint_dir, "dedup_stream")


def quarantine_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append one row per rejected landed row and reason, copies once."""
    rows = drop_copies(read_landing(spark, landing_dir, max_files_per_trigger))
    return append_to_parquet(audit.rejection_reasons(rows), out_dir, checkpoint_dir, "quarantine_stream")


def city_kpis_stream(spark: SparkSession, landing_dir: str, table: VersionedTable, checkpoint_dir: str,
                     core_keywords: Sequence[str], max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep per-city compliance current; every landed row counts, copies included."""
    prepared = prepare_recorded(read_landing(spark, landing_dir, max_files_per_trigger), core_keywords)
    counts = (prepared.where(F.col("city").isNotNull()).groupBy("city")
              .agg(F.count(F.lit(1)).alias("total"), F.count_if(metrics.is_met()).alias("met"),
                   F.count_if(metrics.is_missed()).alias("missed"))
              .withColumn("rate", pct(F.col("met"), F.col("total"))))
    return publish_versions(counts, table, checkpoint_dir, "city_kpis_stream", "complete")


def sale_week_stream(spark: SparkSession, landing_dir: str, table: VersionedTable, checkpoint_dir: str,
                     core_keywords: Sequence[str], max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep compliance per sale week (Monday to Sunday) current, however late a sale lands.

    The state holds one row per week.
    """
    prepared = prepare_recorded(read_landing(spark, landing_dir, max_files_per_trigger), core_keywords)
    weeks = (prepared.where(F.col("sold_at").isNotNull())
             .groupBy(F.trunc(F.to_date("sold_at"), "week").alias("week_start"))
             .agg(F.count(F.lit(1)).alias("total"), F.count_if(metrics.is_met()).alias("met"),
                  F.count_if(metrics.is_missed()).alias("missed"),
                  F.count_if(metrics.is_pending()).alias("pending"))
             .withColumn("rate", pct(F.col("met"), F.col("total"))))
    return publish_versions(weeks, table, checkpoint_dir, "sale_week_stream", "complete")


def carrier_alerts_stream(spark: SparkSession, landing_dir: str, table: VersionedTable, checkpoint_dir: str,
                          core_keywords: Sequence[str], params: AlertParams = AlertParams(),
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the list of carriers whose compliance so far is under the minimum.

    The running counts per carrier are state; each batch publishes the
    carriers below the threshold, so a carrier that recovers drops out.
    """
    prepared = prepare_recorded(read_landing(spark, landing_dir, max_files_per_trigger), core_keywords)
    rates = (prepared.where(F.col("carrier").isNotNull()).groupBy("carrier")
             .agg(F.count(F.lit(1)).alias("total"), F.count_if(metrics.is_met()).alias("met"))
             .withColumn("rate", ratio_pct(F.col("met"), F.col("total"))))
    low = rates.where(F.col("rate") < params.min_carrier_rate)
    return publish_versions(low, table, checkpoint_dir, "carrier_alerts_stream", "complete")


def upsert_lines_stream(spark: SparkSession, landing_dir: str, table: MonthlyLines, checkpoint_dir: str,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Merge each landing batch into the current-lines table, rewriting only its months of sale.

    Copies are dropped first, so versions add up across batches; the
    winner rule is a maximum, so the result does not depend on batching.
    """
    rows = drop_copies(read_landing(spark, landing_dir, max_files_per_trigger).select(*VERSION_COLUMNS))
    q = (rows.writeStream.outputMode("append")
         .foreachBatch(lambda batch, batch_id: table.merge(batch, batch_id, copies=False))
         .option("checkpointLocation", checkpoint_dir)
         .queryName("upsert_lines_stream").trigger(availableNow=True).start())
    return _run(q)
