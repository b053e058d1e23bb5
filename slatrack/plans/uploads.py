"""Load uploaded workbook files into the prepared shipment table.

Files are decoded once and their rows written down. What follows reads those
rows, so a lost executor costs no second decoding. A file that cannot be read
to its end gives no prepared rows; it is reported instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatrack.operators.prepare import RECORDED_COLUMNS, parse_common, recorded_fields
from slatrack.sources.sheets import workbook_rows
from slatrack.sources.workbooks import decode_workbooks


def load_workbooks(files: DataFrame, core_keywords: Sequence[str], out_dir: str) -> dict[str, str]:
    """Prepare the rows of all workbooks in a table of `path` and `content`.

    Writes and returns the paths of three tables: `cells` (the decoded rows),
    `unreadable` (file_path and error of files that cannot be read) and
    `prepared` (file_path and the recorded profile's columns, one row per kept
    sheet row). Each file's own sheet, header row and columns count, so files
    that lack different columns can be loaded together.
    """
    spark = files.sparkSession
    paths = {name: f"{out_dir}/{name}" for name in ("cells", "unreadable", "prepared")}
    decode_workbooks(files).write.parquet(paths["cells"])
    cells = spark.read.parquet(paths["cells"])
    cells.where(F.col("error").isNotNull()).select("file_path", "error").write.parquet(paths["unreadable"])
    readable = cells.join(spark.read.parquet(paths["unreadable"]), "file_path", "left_anti")
    rows = workbook_rows(readable.withColumn("load_id", F.col("file_path")))  # a path is used once
    columns = [c for c in RECORDED_COLUMNS if c != "load_id"]
    (recorded_fields(parse_common(rows), core_keywords).select("file_path", *columns)
     .write.parquet(paths["prepared"]))
    return paths
