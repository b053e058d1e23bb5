"""Spellings of made-up cities and carriers."""

from __future__ import annotations

from slatrack.operators.spellings import canonical_spellings, respell


def test_the_commonest_spelling_stands_for_all(spark):
    rows = [("Bogotá", "X")] * 2 + [("BOGOTA ", "x"), (" bogotá", None), ("Itagüí", "X"), ("Itagui", "ñ"), (None, "N")]
    table = spark.createDataFrame(rows, "city string, carrier string")
    found = canonical_spellings(table, ["city", "carrier"]).persist()
    assert {(r["field"], r["value"]): (r["n"], r["canonical"], r["spellings"]) for r in found.collect()} == {
        ("city", "Bogotá"): (2, "Bogotá", 3), ("city", "BOGOTA "): (1, "Bogotá", 3), ("city", " bogotá"): (1, "Bogotá", 3),
        ("city", "Itagüí"): (1, "Itagüí", 1), ("city", "Itagui"): (1, "Itagui", 1),
        ("carrier", "X"): (3, "X", 2), ("carrier", "x"): (1, "X", 2), ("carrier", "ñ"): (1, "ñ", 1), ("carrier", "N"): (1, "N", 1)}
    merged = {r["city"]: r["count"] for r in respell(table, found, "city").groupBy("city").count().collect()}
    assert merged == {"Bogotá": 4, "Itagüí": 1, "Itagui": 1, None: 1}
