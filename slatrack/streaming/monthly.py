"""Current shipment lines by month of sale, merged so that a batch rewrites only its own months.

A batch is merged in two steps. Its months are written to a folder of their
own, then they replace those of the table. A batch that is replayed after the
first step only repeats the second, so versions are never counted twice, and
one that is replayed before starts from the unchanged table. Read the table
between batches: while months are replaced, a reader may miss their files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slatrack.functions.dates import parse_day_first
from slatrack.operators.lines import LINE_COLUMNS, current_lines, merge_lines
from slatrack.streaming.tables import delete, exists


def sale_month(sold_on: Column) -> Column:
    """Year and month of a typed sale date as one number (202503), 0 where it can't be read."""
    sold = parse_day_first(sold_on)
    return F.coalesce(F.year(sold) * 100 + F.month(sold), F.lit(0))


class MonthlyLines:
    """The current-lines table under `root`."""

    def __init__(self, root: str):
        self.table, self.staged = f"{root}/lines", f"{root}/staged"
        self._last: str | None = None

    def read(self, spark: SparkSession) -> DataFrame | None:
        """The table with its `sale_month`, or None before the first batch."""
        return spark.read.parquet(self.table) if exists(spark, self.table) else None

    def merge(self, rows: DataFrame, batch_id: int, copies: bool = True) -> None:
        """Merge landed rows, of which no (load, sheet row) has been merged in another batch.

        Without `copies`, none comes twice in this batch either.
        """
        spark, staged = rows.sparkSession, f"{self.staged}/{batch_id}"
        if not exists(spark, f"{staged}/_SUCCESS"):
            new = current_lines(rows, copies).persist()
            months = [r[0] for r in new.select(sale_month(F.col("sold_on"))).distinct().collect()]  # of a calendar
            old = self.read(spark)
            merged = new if old is None else merge_lines(old.where(F.col("sale_month").isin(months)), new)
            (merged.withColumn("sale_month", sale_month(F.col("sold_on"))).hint("rebalance", F.col("sale_month"))
             .write.mode("overwrite").partitionBy("sale_month").parquet(staged))
            new.unpersist()
            if not months:
                return
        (spark.read.schema(f"{_SCHEMA}, sale_month int").parquet(staged).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("sale_month").parquet(self.table))
        if self._last not in (None, staged):
            delete(spark, self._last)  # written by this object, and no replay needs it any more
        self._last = staged


_SCHEMA = ("order_no string, product string, sold_on string, load_id long, row_idx int, landed_at timestamp_ntz, "
           "delivered_on string, status string, versions long")
assert tuple(c.split()[0] for c in _SCHEMA.split(", ")) == LINE_COLUMNS
