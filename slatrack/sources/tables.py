"""Readers of the landed Parquet tables and of the two lookups.

Every reader returns a lazy DataFrame; callers select the columns they use,
so Catalyst prunes the Parquet scan to them and pushes filters into it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatrack.config import Limits


def table_path(data_dir: str, name: str) -> str:
    """Path of table `name` in a folder of `<name>.parquet` tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def shipment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed sheet rows: landing columns plus 21 text columns."""
    return read_table(spark, data_dir, "shipment_rows")


def sheet_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw workbook rows, before the data sheet and header are known."""
    return read_table(spark, data_dir, "sheet_cells")


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-working dates, one row per date."""
    return read_table(spark, data_dir, "holiday_calendar")


def sla_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destination keywords of the short-SLA zone, by tier."""
    return read_table(spark, data_dir, "sla_keywords")


def keyword_list(keywords: DataFrame, tier: str | None = None,
                 limits: Limits = Limits()) -> list[str]:
    """The distinct keywords (of one tier, or all), checked to be a small lookup.

    The list becomes literals of every task's expression, so its size is
    bounded: more than `limits.max_keywords` keyword rows is an error.
    """
    kw = keywords
    if tier is not None:
        kw = kw.where(F.col("tier") == tier)
    # A limited collect needs no shuffle; a lookup with more rows than the
    # limit is refused rather than truncated.
    rows = (kw.where(F.col("keyword").isNotNull()).select("keyword")
            .limit(limits.max_keywords + 1).collect())
    if len(rows) > limits.max_keywords:
        raise ValueError(f"more than {limits.max_keywords} SLA keyword rows; not a lookup")
    return sorted({r["keyword"] for r in rows})


def workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed workbook files: path, load id, landing time and content in base64."""
    return read_table(spark, data_dir, "workbook_files")
