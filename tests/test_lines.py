"""States of shipment lines over made-up uploads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from slatrack.operators import lines
from slatrack.streaming.monthly import MonthlyLines
from tests.conftest import sf_dir


def day(k):
    return dt.datetime(2025, 1, k)


def uploads(spark, versions):
    """Landed rows of one line; each version is (landed day, load, row, delivery, status)."""
    rows = [("A ", "p", "01/01/2025", day(d), load, row, delivered, status) for d, load, row, delivered, status in versions]
    return spark.createDataFrame(rows, "order_no string, product string, sold_on string, landed_at timestamp_ntz, "
                                       "load_id long, row_idx int, delivered_on string, status string")


def test_states_are_runs_of_equal_versions(spark):
    landed = uploads(spark, [(1, 1, 0, None, "PTE"), (1, 1, 0, None, "PTE"), (1, 1, 3, None, "PTE"), (2, 2, 0, "x", None),
                             (2, 3, 0, "x", "PTE"), (4, 4, 0, None, "PTE")])
    found = lines.line_history(landed.repartition(4)).orderBy("state_no").collect()
    assert [tuple(r)[3:] for r in found] == [
        (1, None, "PTE", day(1), day(2), 2), (2, "x", None, day(2), day(2), 1), (3, "x", "PTE", day(2), day(4), 1),
        (4, None, "PTE", day(4), None, 1)]


def test_a_past_state_is_what_had_landed_by_then(spark):
    raw = spark.read.parquet(f"{sf_dir('sf0.01')}/shipment_rows.parquet")
    history = lines.line_history(raw).persist()
    moments = [r[0] for r in raw.select("landed_at").distinct().orderBy("landed_at").collect()]
    for moment in (moments[0], moments[len(moments) // 2], moments[-1]):
        then = lines.current_lines(raw.where(F.col("landed_at") <= F.lit(moment))).select(*lines.LINE_KEY, "delivered_on", "status")
        now = lines.lines_at(history, F.lit(moment))
        assert then.count() == now.count() > 0 and then.exceptAll(now).isEmpty()
    history.unpersist()


def files(folder):
    return {p.parent.name: p.name for p in folder.glob("lines/sale_month=*/*.parquet")}


def test_a_merge_rewrites_only_its_months_and_can_be_replayed(spark, tmp_path):
    def landed(load, *sold):
        rows = [(f"o{k}", "p", s, day(load), load, k, None, f"s{load}") for k, s in enumerate(sold)]
        return spark.createDataFrame(rows, "order_no string, product string, sold_on string, landed_at timestamp_ntz, "
                                           "load_id long, row_idx int, delivered_on string, status string")

    first = landed(1, "03/01/2025", "04/02/2025", "no date")
    second = landed(2, "03/01/2025", "04/02/2025").where("row_idx = 1").union(landed(2, "05/03/2025"))
    table = MonthlyLines(str(tmp_path))
    assert table.read(spark) is None
    table.merge(first, 0)
    before = files(tmp_path)
    assert set(before) == {"sale_month=202501", "sale_month=202502", "sale_month=0"}
    table.merge(second, 1)
    after = files(tmp_path)
    assert {m for m in after if after[m] != before.get(m)} == {"sale_month=202502", "sale_month=202503"}
    want = sorted(map(tuple, lines.current_lines(first.union(second)).collect()))
    for again in (table, MonthlyLines(str(tmp_path))):  # a replay in the same run, and one after a restart
        assert sorted(map(tuple, again.read(spark).drop("sale_month").collect())) == want
        again.merge(second, 1)
    assert sorted(map(tuple, table.read(spark).drop("sale_month").collect())) == want
    table.merge(second.limit(0), 2)
    assert sorted(map(tuple, table.read(spark).drop("sale_month").collect())) == want


def test_withdrawing_a_load_leaves_what_the_others_brought(spark):
    raw = spark.read.parquet(f"{sf_dir('sf0.01')}/shipment_rows.parquet")
    load = raw.agg(F.max("load_id")).first()[0]
    found = lines.withdrawn_lines(raw, load).persist()
    assert {r[0] for r in found.select("effect").distinct().collect()} >= {"removed", "restored"}
    columns = [*lines.LINE_KEY, "load_id", "row_idx"]
    kept = lines.current_lines(raw).join(found, list(lines.LINE_KEY), "left_anti").select(columns)
    after = kept.union(found.where("effect != 'removed'").select(columns))
    assert after.exceptAll(lines.current_lines(raw.where(F.col("load_id") != load)).select(columns)).isEmpty()
    assert lines.withdrawn_lines(raw, -1).isEmpty()
    found.unpersist()
