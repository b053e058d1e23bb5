"""Workbook files that lack different columns, loaded together. All workbooks are made up."""

from __future__ import annotations

import io
import re
import zipfile
from xml.sax.saxutils import escape

from slatrack.operators.prepare import RECORDED_COLUMNS
from slatrack.plans import jobs
from slatrack.plans.uploads import load_workbooks
from tests.conftest import sf_dir

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOC = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
RELS = "http://schemas.openxmlformats.org/package/2006/relationships"


def book(rows, cut=None):
    """A workbook of one data sheet; a row is None or a list of texts."""
    body = "".join("<row>" + "".join(
        "<c/>" if v is None else f'<c t="inlineStr"><is><t>{escape(v)}</t></is></c>' for v in row or []) + "</row>"
        for row in rows)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{DOC}"><sheets>'
                                      '<sheet name="Base" sheetId="1" r:id="r1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{RELS}">'
                                                 '<Relationship Id="r1" Target="worksheets/s.xml" Type="ws"/></Relationships>')
        sheet = f'<worksheet xmlns="{MAIN}"><sheetData>{body}</sheetData></worksheet>'
        z.writestr("xl/worksheets/s.xml", sheet if cut is None else sheet[:cut])
    return buf.getvalue()


def test_files_that_lack_different_columns(spark, tmp_path):
    files = {
        "whole": book([["No orden", "Fecha Venta", "Fecha de Entrega", "Cumple NNS", "Responsable Incumplimiento",
                        "Causal de Incumplimiento", "No orden"],
                       ["1", "03/02/2025", "20/02/2025", "NO CUMPLE", " Bodega ", None, "9"], ["nan", "04/02/2025"],
                       None, ["TOTAL"]]),
        "no_order": book([["Reponsable Incumplimiento", "Ciudad", "Mes"], ["x", "Y", None], [None, None, "MARZO"], None]),
        "no_month": book([["No orden", "Fecha de Entrega", "Cumple NNS"], ["7", "01/03/2025", "no cumple"]]),
        "no_header": book([["a", "b"], ["c", "d"]]),
        "broken": book([["No orden"], ["1"], ["2"]], cut=-60),
        "text": b"No orden,1",
        "~$whole": b"lock",
    }
    table = spark.createDataFrame([(f"in/{name}.xlsx", data) for name, data in files.items()], "path string, content binary")
    paths = load_workbooks(table, ["y"], f"{tmp_path}/out")
    found = {(re.split("[/.]", r["file_path"])[1], r["row_idx"]): (r["order_no"], r["month_no"], r["month_label"], r["area"],
             r["cause"], r["status"], r["delivery_dev"], r["sla_days"]) for r in spark.read.parquet(paths["prepared"]).collect()}
    assert found == {
        ("whole", 1): ("1", 2, "Febrero", "Bodega", None, "No cumple", 12, 5),
        ("whole", 4): ("TOTAL", None, None, None, None, "PTE", 0, 5),
        ("no_order", 1): (None, None, None, "x", "", "PTE", 0, 3),
        ("no_order", 2): (None, 3, "MARZO", None, "", "PTE", 0, 5),
        ("no_month", 1): ("7", 1, "Enero", "", "", "No cumple", 0, 5),
        ("no_header", 1): (None, 1, "Enero", "", "", "PTE", 0, 5),
    }
    errors = spark.read.parquet(paths["unreadable"]).collect()
    assert {re.split("[/.]", r["file_path"])[1] for r in errors} == {"broken", "text"} and all(r["error"] for r in errors)


def test_every_readable_landed_file_is_loaded(spark):
    data = sf_dir("sf0.01")
    rows = jobs.prepare_workbook_files(spark, data)
    assert rows.columns == ["file_path", *(c for c in RECORDED_COLUMNS if c != "load_id")]
    raw = jobs.scan_workbooks(spark, data)
    readable = {r["file_path"] for r in raw.where("error is null").select("file_path").distinct().collect()}
    loaded = {r["file_path"]: r["count"] for r in rows.groupBy("file_path").count().collect()}
    assert set(loaded) == readable and rows.count() == rows.dropDuplicates(["file_path", "row_idx"]).count()
