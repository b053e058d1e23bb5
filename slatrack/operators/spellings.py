"""One common spelling for each city, carrier, customer, category and cause.

People type the same name with other capitals, accents or spaces. Values that
are equal without these are spellings of one another, and the commonest of them
stands for all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slatrack.functions.text import fold_city

SPELLED_FIELDS = ("city", "carrier", "customer", "category", "cause")


def canonical_spellings(prepared: DataFrame, fields: Sequence[str] = SPELLED_FIELDS) -> DataFrame:
    """field, value, n (rows with it), canonical and spellings (values that share it).

    Ties go to the value that sorts first. One pass counts all fields; only
    distinct values are compared.
    """
    pairs = F.array(*(F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields))
    counts = (prepared.select(F.inline(pairs)).where(F.col("value").isNotNull())
              .groupBy("field", "value").agg(F.count("*").alias("n")))
    same = Window.partitionBy("field", "folded")
    best = F.min(F.struct((-F.col("n")).alias("less"), "value")).over(same)
    return (counts.withColumn("folded", fold_city(F.col("value")))
            .select("field", "value", "n", best["value"].alias("canonical"), F.count("*").over(same).alias("spellings")))


def respell(prepared: DataFrame, spellings: DataFrame, field: str) -> DataFrame:
    """Put the common spelling in place of each value of a field, so that breakdowns merge."""
    known = (spellings.where((F.col("field") == field) & (F.col("value") != F.col("canonical")))
             .select(F.col("value").alias(field), "canonical"))
    spelled: Column = F.coalesce("canonical", field)
    return prepared.join(known, field, "left").withColumn(field, spelled).select(*prepared.columns)
