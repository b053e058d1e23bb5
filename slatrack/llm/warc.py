"""WARC archives of crawled pages: a sharded writer and its reader.

Records are sorted by key across the cluster. Each task writes its range to
compressed files and starts a new one when a size is reached. A file is
written under a temporary name and renamed when complete; a task that is
repeated writes the same bytes under the same names. Only files that the
manifest lists, itself written last, belong to the archive.

All headers, lengths and digests are made from the records, so equal tables
give equal records. Of equal payloads one is stored, and the others revisit it.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REVISIT_PROFILE = "http://netpreservation.org/warc/1.1/revisit/identical-payload-digest"
_MANIFEST = "file string, records bigint, bytes bigint, sha1 string"
_PRINTABLE = "".join(map(chr, range(0x21, 0x7F)))


@dataclass(frozen=True)
class WarcParams:
    """`file_bytes`: compressed size at which a new file begins. `min_revisit`:
    smaller payloads are stored each time. `date`: of all records. `level`: of
    compression."""

    file_bytes: int = 64_000_000
    min_revisit: int = 1000
    date: str = "1970-01-01T00:00:00Z"
    level: int = 6


def _headers(*fields: tuple[str, object]) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None).encode()


def _record_id(key: object, digest: bytes) -> str:
    return f"<urn:page:{'' if key is None else quote(str(key), safe='')}:{digest.hex()}>"


def record(key: object, url: str | None, payload: bytes, refers_to: object, params: WarcParams) -> bytes:
    """One record, a revisit of page `refers_to` unless that is None."""
    digest = hashlib.sha1(payload).digest()
    revisit = refers_to is not None
    block = b"HTTP/1.1 200 OK\r\n" + _headers(
        ("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))) + b"\r\n"
    if not revisit:
        block += payload

    def labelled(value: bytes) -> str:
        return "sha1:" + base64.b32encode(value).decode()

    return b"WARC/1.1\r\n" + _headers(
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", _record_id(key, digest)), ("WARC-Date", params.date),
        ("WARC-Target-URI", None if url is None else quote(url, safe=_PRINTABLE)),
        ("WARC-Refers-To", _record_id(refers_to, digest) if revisit else None),
        ("WARC-Profile", REVISIT_PROFILE if revisit else None),
        ("WARC-Payload-Digest", labelled(digest)),
        ("WARC-Block-Digest", labelled(hashlib.sha1(block).digest())),
        ("Content-Type", "application/http;msgtype=response"), ("Content-Length", len(block)),
    ) + b"\r\n" + block + b"\r\n\r\n"


class _Shard:
    """The files of one task."""

    def __init__(self, folder: str, params: WarcParams):
        self.files, self.folder = FileSystem.from_uri(folder)
        self.params, self.made, self.stream = params, [], None

    def write(self, data: bytes) -> None:
        if self.stream is None:
            self.draft = posixpath.join(self.folder, f"_draft-{uuid.uuid4().hex}")
            self.stream = self.files.open_output_stream(self.draft, compression=None)
            self.records, self.size, self.digest = 0, 0, hashlib.sha1()
        packer = zlib.compressobj(self.params.level, wbits=31)  # each record is a gzip member
        packed = packer.compress(data) + packer.flush()
        self.stream.write(packed)
        self.digest.update(packed)
        self.records += 1
        self.size += len(packed)
        if self.size >= self.params.file_bytes:
            self.close()

    def close(self) -> None:
        if self.stream is not None:
            self.stream.close()
            self.stream = None
            name = f"part-{TaskContext.get().partitionId():05d}-{len(self.made):05d}.warc.gz"
            self.files.move(self.draft, posixpath.join(self.folder, name))
            self.made.append((name, self.records, self.size, self.digest.hexdigest()))


def write_warc(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url",
               html: str = "html", params: WarcParams = WarcParams()) -> None:
    """Write a record for every row into `folder`, a new folder that all executors share.

    Of rows with equal payloads, those with the largest key are stored and the
    others revisit it. A null payload is empty, and a null key is kept as such.
    """
    page = pages.select(F.col(key).alias("key"), F.col(url).alias("url"),
                        F.coalesce(html, F.lit("")).cast("binary").alias("payload"))
    sums = (page.where(F.octet_length("payload") >= params.min_revisit)
            .select("key", F.sha1("payload").alias("digest")))
    repeated = (sums.groupBy("digest").agg(F.count("*").alias("n"), F.max("key").alias("last"))
                .where("n > 1 and last is not null").select("digest", "last"))
    # Each revisit's target travels as a row of its own that sorts before its
    # page, so the payloads are shuffled only once.
    revisits = (sums.join(repeated, "digest").where("not key <=> last").distinct()
                .select("key", F.lit(None).cast("string").alias("url"),
                        F.lit(None).cast("binary").alias("payload"), "digest", "last"))
    last = F.lit(None).cast(pages.schema[key].dataType).alias("last")
    rows = (page.select("*", F.lit(None).cast("string").alias("digest"), last).union(revisits)
            .repartitionByRange("key").sortWithinPartitions("key", F.col("digest").desc_nulls_last(), "url", "payload"))
    files, path = FileSystem.from_uri(folder)
    files.create_dir(path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, targets, at = _Shard(folder, params), {}, None
        for batch in batches:
            for key, url, payload, digest, target in zip(*(batch[c] for c in batch.schema.names), strict=True):
                key, payload = key.as_py(), payload.as_py()
                if key != at:
                    targets, at = {}, key
                if payload is None:
                    targets[digest.as_py()] = target.as_py()
                else:
                    to = targets.get(hashlib.sha1(payload).hexdigest()) if targets else None
                    shard.write(record(key, url.as_py(), payload, to, params))
        shard.close()
        columns = list(zip(*shard.made, strict=True)) or [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.string()), strict=True)],
            names=["file", "records", "bytes", "sha1"])

    rows.mapInArrow(write, _MANIFEST).write.parquet(posixpath.join(folder, "manifest"))


def _members(stream: pa.NativeFile) -> Iterator[bytes]:
    """The gzip members of a file, one after the other."""
    packer, parts = zlib.decompressobj(wbits=31), []
    while chunk := stream.read(1 << 16):
        while chunk:
            parts.append(packer.decompress(chunk))
            chunk = packer.unused_data
            if packer.eof:
                yield b"".join(parts)
                packer, parts = zlib.decompressobj(wbits=31), []
    if any(parts):
        raise ValueError("the last record is cut off")


def parse(data: bytes) -> dict[str, object]:
    """The fields of one record; the payload of a revisit is None."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(next(x for x in http.split(b"\r\n") if x.startswith(b"Content-Length: "))[16:])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != length or hashlib.sha1(payload).digest() != digest):
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")

    def page(name: str) -> str | None:
        return unquote(fields[name].split(":")[2]) or None if name in fields else None

    return {"key": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"),
            "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"),
            "payload_bytes": length, "payload_digest": digest.hex(), "payload": None if revisit else payload}


def read_warc(spark: SparkSession, folder: str, key: str = "page_id", key_type: str = "bigint",
              payloads: bool = True) -> DataFrame:
    """All records of an archive: key, url, record_type, refers_to, payload_bytes, payload_digest, payload.

    The digest is in lower-case hex. Every stored payload is checked against
    it. Without `payloads`, the last column is left out.
    """
    schema = T.StructType([T.StructField(n, t) for n, t in (
        ("key", T.StringType()), ("url", T.StringType()), ("record_type", T.StringType()),
        ("refers_to", T.StringType()), ("payload_bytes", T.LongType()), ("payload_digest", T.StringType()),
        ("payload", T.BinaryType())) if payloads or n != "payload"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = FileSystem.from_uri(folder)

        def batch_of(rows: list[dict]) -> pa.RecordBatch:
            types = {"payload_bytes": pa.int64(), "payload": pa.binary()}
            return pa.RecordBatch.from_arrays(
                [pa.array([r[n] for r in rows], types.get(n, pa.string())) for n in schema.names], names=schema.names)

        for batch in batches:
            for name in batch["file"].to_pylist():
                rows, size = [], 0
                with files.open_input_stream(posixpath.join(path, name), compression=None) as stream:
                    for data in _members(stream):
                        rows.append(parse(data))
                        size += len(data) if payloads else 500
                        if size > 4_000_000:
                            yield batch_of(rows)
                            rows, size = [], 0
                yield batch_of(rows)

    manifest = spark.read.parquet(posixpath.join(folder, "manifest")).select("file")
    found = manifest.repartition(max(1, manifest.count()), "file").mapInArrow(read, schema)
    return found.select(F.col("key").cast(key_type).alias(key), "url", "record_type",
                        F.col("refers_to").cast(key_type).alias("refers_to"),
                        *(c for c in schema.names[4:]))
