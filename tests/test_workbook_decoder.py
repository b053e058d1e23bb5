"""The .xlsx decoder on a small hand-built workbook, read through Spark."""

from __future__ import annotations

import io
import os
import tempfile
import zipfile

from slatrack.sources.workbooks import decode_workbook, scan_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELS = "http://schemas.openxmlformats.org/package/2006/relationships"
DOC = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _book() -> bytes:
    """Made-up workbook: a summary sheet and a data sheet using shared strings,
    a date-formatted serial, a date-time serial, a boolean, an error cell, a
    number, a missing-value text and a gap in the columns."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml",
                   f'<workbook xmlns="{MAIN}" xmlns:r="{DOC}"><sheets>'
                   '<sheet name="Resumen" sheetId="1" r:id="rId1"/>'
                   '<sheet name="Base Ventas" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="{RELS}">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="ws"/>'
                   '<Relationship Id="rId2" Target="/xl/worksheets/sheet2.xml" Type="ws"/></Relationships>')
        z.writestr("xl/sharedStrings.xml",
                   f'<sst xmlns="{MAIN}"><si><t>No orden</t></si><si><t>Fecha Venta</t></si>'
                   '<si><r><t>Bogo</t></r><r><t>tá</t></r></si><si><t>N/A</t></si></sst>')
        z.writestr("xl/styles.xml",
                   f'<styleSheet xmlns="{MAIN}"><numFmts count="1"><numFmt numFmtId="164" formatCode="dd/mm/yyyy hh:mm"/></numFmts>'
                   '<cellXfs count="3"><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/></cellXfs></styleSheet>')
        z.writestr("xl/worksheets/sheet1.xml",
                   f'<worksheet xmlns="{MAIN}"><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>Total</t></is></c>'
                   '</row></sheetData></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml",
                   f'<worksheet xmlns="{MAIN}"><sheetData>'
                   '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>'
                   '<row r="3"><c r="A3"><v>1001</v></c><c r="B3" s="1"><v>45306</v></c><c r="D3" t="s"><v>2</v></c></row>'
                   '<row r="4"><c r="A4"><v>12.5</v></c><c r="B4" s="2"><v>45306.75</v></c><c r="C4" t="b"><v>1</v></c>'
                   '<c r="D4" t="e"><v>#N/A</v></c><c r="E4" t="s"><v>3</v></c></row>'
                   '</sheetData></worksheet>')
    return buf.getvalue()


def test_decode_cells():
    rows = list(decode_workbook("book.xlsx", _book()))
    assert rows == [
        ("book.xlsx", 0, "Resumen", 0, ["Total"], None),
        ("book.xlsx", 1, "Base Ventas", 0, ["No orden", "Fecha Venta"], None),
        ("book.xlsx", 1, "Base Ventas", 2, ["1001", "15/01/2024", None, "Bogotá"], None),
        ("book.xlsx", 1, "Base Ventas", 3, ["12.5", "15/01/2024 18:00:00", "True"], None),
    ]


def test_scan_folder_with_bad_file_and_lock(spark):
    folder = tempfile.mkdtemp(prefix="slatrack-books-")
    with open(os.path.join(folder, "a.xlsx"), "wb") as f:
        f.write(_book())
    with open(os.path.join(folder, "broken.xlsx"), "wb") as f:
        f.write(b"not a zip")  # made up: a damaged upload
    with open(os.path.join(folder, "~$a.xlsx"), "wb") as f:
        f.write(b"lock")  # made up: an editor's lock file
    rows = scan_workbooks(spark, folder).collect()
    assert sum(r["error"] is None for r in rows) == 4
    bad = [r for r in rows if r["error"] is not None]
    assert len(bad) == 1 and bad[0]["file_path"].endswith("broken.xlsx")
    assert not any("~$" in r["file_path"] for r in rows)


def test_rows_without_positions_and_the_1904_date_system():
    buf = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(_book())) as old, zipfile.ZipFile(buf, "w") as z:
        for name in old.namelist():
            text = old.read(name).decode()
            if name == "xl/workbook.xml":
                text = text.replace("<sheets>", '<workbookPr date1904="1"/><sheets>')
            if name == "xl/worksheets/sheet2.xml":
                text = text.replace('<row r="4">', "<row>").replace(' r="B4"', "").replace(' r="C4"', "")
            z.writestr(name, text)
    rows = list(decode_workbook("book.xlsx", buf.getvalue()))
    assert [r[3:5] for r in rows[2:]] == [
        (2, ["1001", "16/01/2028", None, "Bogotá"]), (3, ["12.5", "16/01/2028 18:00:00", "True"])]
