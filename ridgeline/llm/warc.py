"""Web pages as WARC archives: one gzip member per record, and a sequential reader.

Spark's text writer puts the archives wherever the session can write. It ends each row with a
zero byte, which is the last byte of every gzip member under 16 MB; the rows leave it out.
Longer records are split into segments, as the format provides.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.tables import bound_batches
from ridgeline.session import shared_root

_SEGMENT = 8 << 20
_SAME = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ = "page_id {kind}, url string, record_type string, refers_to {kind}, payload_bytes long, payload_digest string, payload binary, valid boolean"


def _member(fields: dict[str, object], block: bytes) -> bytes:
    """A gzip member with one record, without its last byte."""
    head = "".join(f"{k}: {v}\r\n" for k, v in (fields | {"Content-Length": len(block)}).items() if v is not None)
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    out = packer.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()
    return out[:-1]


def record(page_id, url: str | None, payload: bytes, digest: str, refers_to, date: str) -> list[bytes]:
    """The record of one page, in as many members as it has segments."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    name = f"<urn:page:{'' if page_id is None else page_id}>"
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": name, "WARC-Date": date,
        "WARC-Target-URI": None if url is None else " ".join(url.split()), "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None, "WARC-Profile": _SAME if revisit else None,
        "Content-Type": "application/http;msgtype=response",
    }
    if len(block) <= _SEGMENT:
        return [_member(fields, block)]
    parts = [block[i : i + _SEGMENT] for i in range(0, len(block), _SEGMENT)]
    rest = {"WARC-Type": "continuation", "WARC-Date": date, "WARC-Segment-Origin-ID": name}
    out = [_member(fields | {"WARC-Segment-Number": 1}, parts[0])]
    for k, part in enumerate(parts[1:], 2):
        total = len(block) if k == len(parts) else None
        out.append(_member(rest | {"WARC-Record-ID": f"<urn:page:{page_id}:{k}>", "WARC-Segment-Number": k, "WARC-Segment-Total-Length": total}, part))
    return out


def write_warc(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 100, pages_per_file: int = 20000) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) to archives below ``path``.

    A null html is an empty payload. Of pages with equal payloads of at least ``least_bytes``
    the smallest page_id is a response and the others are revisits that refer to it; rows
    that repeat this page_id are responses as well, and so are pages without an id. A file
    holds up to ``pages_per_file`` pages of a task, each with all its segments.
    """
    bound_batches(pages.sparkSession)
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    known = pages.select("page_id", F.sha2(html, 256).alias("digest"), F.octet_length(html).alias("n")).where(
        F.col("page_id").isNotNull() & (F.col("n") >= least_bytes))
    first = known.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("refers_to < last")
    again = known.join(first, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()

    def pack(batches):
        for b in batches:
            # a page is one row, so that its segments stay in one file
            pages = [b"\0".join(record(r["page_id"], r["url"], r["html"].encode(), r["digest"], r["refers_to"], date)) for r in b.to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(pages, pa.binary())], names=["members"])

    packed = rows.join(again, ["page_id", "digest"], "left").mapInArrow(pack, "members binary")
    packed.select(F.col("members").cast("string")).write.option("lineSep", "\0").option("maxRecordsPerFile", pages_per_file).text(path)


def members(data: memoryview) -> Iterator[tuple[dict[str, str], bytes]]:
    """(fields, block) of each record in an archive, decompressing one member at a time."""
    at = 0
    while at < len(data):
        unpacker, text = zlib.decompressobj(31), bytearray()
        while not unpacker.eof:
            if at >= len(data):
                raise ValueError("the archive ends inside a record")
            chunk = data[at : at + 65536]
            text += unpacker.decompress(chunk)
            at += len(chunk)
        at -= len(unpacker.unused_data)
        head, _, rest = bytes(text).partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        fields = dict(x.split(": ", 1) for x in lines)
        size = int(fields["Content-Length"])
        if not version.startswith("WARC/") or rest[size:] != b"\r\n\r\n":
            raise ValueError(f"a record's length is not {size}")
        yield fields, rest[:size]


def read_warc(spark: SparkSession, path: str, id_type: str = "long") -> DataFrame:
    """The pages in the archives below ``path``.

    Returns page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload (null
    for revisits) and valid: whether a response's payload has the recorded digest and length.
    """
    number = int if id_type in ("long", "bigint", "int") else str

    def page(name):
        text = (name or "")[10:-1]
        return number(text) if text else None

    def unpack(batches):
        for batch in batches:
            for data in batch.column(0):
                out, size, whole = [], 0, None
                for fields, block in members(memoryview(data.as_buffer())):
                    if fields["WARC-Type"] == "continuation":
                        whole[1].append(block)
                        if "WARC-Segment-Total-Length" not in fields:
                            continue
                        fields, block = whole[0], b"".join(whole[1])
                    elif "WARC-Segment-Number" in fields:
                        whole = fields, [block]
                        continue
                    http, _, payload = block.partition(b"\r\n\r\n")
                    length = int(http.rpartition(b"Content-Length: ")[2])
                    digest, revisit = fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Type"] == "revisit"
                    found = digest if revisit else hashlib.sha256(payload).hexdigest()
                    out.append((page(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"], page(fields.get("WARC-Refers-To")),
                                length if revisit else len(payload), found, None if revisit else payload, found == digest and (revisit or length == len(payload))))
                    size += len(payload)
                    if size > 4 << 20:
                        yield rows(out)
                        out, size = [], 0
                yield rows(out)

    def rows(out):
        ids = pa.int64() if number is int else pa.string()
        types = [ids, pa.string(), pa.string(), ids, pa.int64(), pa.string(), pa.binary(), pa.bool_()]
        names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload", "valid"]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate(types)], names=names)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(unpack, _READ.format(kind="long" if number is int else "string"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """All pages written as WARC archives and read back, with the type and digest of each record."""
    path = f"{shared_root(spark)}/warc-{uuid.uuid4().hex[:12]}"
    write_warc(spark.read.parquet(f"{base_dir.rstrip('/')}/pages.parquet"), path)
    return read_warc(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "valid")
