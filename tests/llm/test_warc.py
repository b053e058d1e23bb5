"""Archives read back after writing."""

from __future__ import annotations

import gzip
import hashlib
import os

from slatrack.llm import warc
from slatrack.llm.warc import WarcParams


def pages():
    """Made-up pages, some with equal content."""
    big, small = "<p>é</p>" * 200, "<p>small</p>"
    rows = [(i, f"http://a.example/{i}?x=\r\ny é", f"<p>{i}</p>" * (i * 40)) for i in range(40)]
    return rows + [(50, "u", big), (70, None, big), (60, "v", big), (80, "s", small), (81, "s", small),
                   (90, "n", None), (91, "e", ""), (None, "k", "<i>no key</i>"), (70, None, big)]


def test_round_trip(spark, tmp_path):
    folder = f"file://{tmp_path}/archive"
    table = spark.createDataFrame(pages(), "page_id long, url string, html string").repartition(4)
    warc.write_warc(table, folder, params=WarcParams(file_bytes=2000))
    found = warc.read_warc(spark, folder).collect()
    stored = {50: 70, 60: 70}
    expected = []
    for key, _, html in pages():
        payload = (html or "").encode()
        to = stored.get(key)
        expected.append((str(key), len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if to else "response",
                         to, None if to else payload))
    assert sorted(expected, key=str) == sorted(
        ((str(r["page_id"]), r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"],
          None if r["payload"] is None else bytes(r["payload"])) for r in found), key=str)


def test_only_whole_files_are_listed(spark, tmp_path):
    folder = f"file://{tmp_path}/archive"
    table = spark.createDataFrame(pages(), "page_id long, url string, html string")
    warc.write_warc(table, folder, params=WarcParams(file_bytes=2000))
    manifest = spark.read.parquet(f"{folder}/manifest").collect()
    names = [n for n in os.listdir(tmp_path / "archive") if not n.startswith(("manifest", "."))]
    assert sorted(r["file"] for r in manifest) == sorted(names)
    assert len(names) > 3
    for r in manifest:
        data = (tmp_path / "archive" / r["file"]).read_bytes()
        assert (len(data), hashlib.sha1(data).hexdigest()) == (r["bytes"], r["sha1"])
        assert gzip.decompress(data).count(b"WARC/1.1\r\n") == r["records"]


def test_empty_table(spark, tmp_path):
    folder = f"file://{tmp_path}/archive"
    warc.write_warc(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert warc.read_warc(spark, folder).collect() == []
