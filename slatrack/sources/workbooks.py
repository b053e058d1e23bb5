"""Decode landed .xlsx workbooks into raw rows, one Spark task per file.

`binaryFile` lists and reads the files; `mapInPandas` decodes each one with
the standard library (an .xlsx file is a zip of XML parts) and emits one
row per sheet row: (file_path, sheet_idx, sheet_name, row_idx, cells,
error). Cell values come out as text in column order; empty cells, error
cells and the usual missing-value texts become null. A file that cannot be
read yields a single row carrying the error, and the other files still
load. Office lock files (`~$*`) are skipped.

Work is split by file: a workbook's size is bounded by the format, and
files of a folder are spread over all executors.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from itertools import islice
from xml.etree import ElementTree as ET

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The decoder needs only the standard library and pandas: ship its code with
# the task, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RAW_ROW_SCHEMA = ("file_path string, sheet_idx int, sheet_name string, row_idx int, "
                  "cells array<string>, error string")

# Cell texts read as missing by default when a sheet is loaded into a table.
MISSING_TEXTS = frozenset({
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
})

# Built-in number formats that display dates or times.
DATE_FORMAT_IDS = frozenset(range(14, 23)) | {45, 46, 47}

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
_M = "{%s}" % _NS["m"]
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")
_EPOCHS = {False: dt.datetime(1899, 12, 30), True: dt.datetime(1904, 1, 1)}  # by "1904 date system"


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(_M + "t"))


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return [_text(si) for si in root.findall("m:si", _NS)]


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Indices of cell styles whose number format shows a date."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    custom = {}
    for nf in root.findall("m:numFmts/m:numFmt", _NS):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", nf.get("formatCode", "")).lower()
        custom[int(nf.get("numFmtId"))] = bool(re.search(r"[dy]", code))
    dates = set()
    for i, xf in enumerate(root.findall("m:cellXfs/m:xf", _NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in DATE_FORMAT_IDS or custom.get(fid, False):
            dates.add(i)
    return dates


def _sheets(z: zipfile.ZipFile) -> tuple[list[tuple[str, str]], dt.datetime]:
    """(sheet name, part path) in workbook order, and day 0 of the workbook's dates."""
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = {r.get("Id"): r.get("Target") for r in rels.findall("rel:Relationship", _NS)}
    out = []
    for s in wb.findall("m:sheets/m:sheet", _NS):
        t = target[s.get("{%s}id" % _NS["r"])]
        path = t.lstrip("/") if t.startswith("/") else posixpath.normpath(posixpath.join("xl", t))
        out.append((s.get("name"), path))
    settings = wb.find("m:workbookPr", _NS)
    return out, _EPOCHS[settings is not None and settings.get("date1904") in ("1", "true")]


def _number_text(v: str, is_date: bool, epoch: dt.datetime) -> str:
    x = float(v)
    if is_date:
        ts = epoch + dt.timedelta(days=x)
        ts = ts.replace(microsecond=0) + dt.timedelta(seconds=round(ts.microsecond / 1e6))
        if ts.hour or ts.minute or ts.second:
            return ts.strftime("%d/%m/%Y %H:%M:%S")
        return ts.strftime("%d/%m/%Y")
    return str(int(x)) if x.is_integer() and abs(x) < 1e15 else repr(x)


def _cell_value(c, shared: list[str], date_styles: set[int], epoch: dt.datetime) -> str | None:
    t = c.get("t", "n")
    if t == "inlineStr":
        is_el = c.find("m:is", _NS)
        value = _text(is_el) if is_el is not None else None
    else:
        v = c.find("m:v", _NS)
        if v is None or v.text is None:
            return None
        if t == "s":
            value = shared[int(v.text)]
        elif t == "e":
            return None
        elif t == "b":
            value = "True" if v.text == "1" else "False"
        elif t in ("str", "d"):
            value = v.text
        else:
            value = _number_text(v.text, int(c.get("s", "0")) in date_styles, epoch)
    if value is None or value in MISSING_TEXTS:
        return None
    return value


def decode_workbook(path: str, content: bytes) -> Iterator[tuple]:
    """Rows (file_path, sheet_idx, sheet_name, row_idx, cells, error) of one workbook."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = _shared_strings(z)
        date_styles = _date_styles(z)
        parts, epoch = _sheets(z)
        for sheet_idx, (name, part) in enumerate(parts):
            row_idx = -1
            with z.open(part) as fh:
                for _, el in ET.iterparse(fh, events=("end",)):
                    if el.tag != _M + "row":
                        continue
                    # Positions are optional: without one, a row or cell follows the last.
                    row_idx = int(el.get("r", row_idx + 2)) - 1
                    col = -1
                    values: dict[int, str | None] = {}
                    for c in el.findall("m:c", _NS):
                        ref = _CELL_REF.match(c.get("r", ""))
                        col = _col_index(ref.group(1)) if ref else col + 1
                        values[col] = _cell_value(c, shared, date_styles, epoch)
                    width = max((k for k, v in values.items() if v is not None), default=-1) + 1
                    yield (path, sheet_idx, name, row_idx, [values.get(i) for i in range(width)], None)
                    el.clear()


def _readable_rows(path: str, content: bytes) -> Iterator[tuple]:
    """The workbook's rows; where it breaks off, a last row with the error."""
    try:
        yield from decode_workbook(path, content)
    except Exception as exc:  # one unreadable file must not stop the load
        yield (path, None, None, None, None, f"{type(exc).__name__}: {exc}")


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["file_path", "sheet_idx", "sheet_name", "row_idx", "cells", "error"]
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            rows = _readable_rows(path, bytes(content))
            while chunk := list(islice(rows, 10_000)):
                yield pd.DataFrame(chunk, columns=columns)


def scan_workbooks(spark: SparkSession, folder: str, glob: str = "*.xlsx") -> DataFrame:
    """Raw rows of every workbook under `folder` (subfolders included).

    Empty rows keep their position as an empty cell list. Use
    `.where(F.col("error").isNull())` for the rows and the complement for
    the files that could not be read.
    """
    # binaryFile packs files into splits of at most spark.sql.files.maxPartitionBytes,
    # which bounds the bytes a task holds; rows are emitted in chunks.
    return decode_workbooks(
        spark.read.format("binaryFile").option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true").load(folder))


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Raw rows of the workbooks in a table of `path` and `content`, lock files left out."""
    return (files.where(~F.element_at(F.split(F.col("path"), "/"), -1).startswith("~$"))
            .select("path", "content").mapInPandas(_decode_batches, RAW_ROW_SCHEMA))
