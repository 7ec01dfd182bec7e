"""WARC archives of web pages: written by Spark tasks, read back as a stream.

Each record is a gzip member of its own. The reader inflates an archive piece by piece, takes each
block by its stated length and checks its digest, so its memory holds one record at a time.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.storage import file_system, scratch_folder, written

#: Equal payloads of at least this many bytes are stored once.
LEAST_BYTES = 0
#: An archive is closed once it has this many bytes.
ARCHIVE_BYTES = 64 << 20
_ID = "urn:x-page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ = 1 << 16


class Record(NamedTuple):
    headers: dict[str, str]
    block: bytes


def digest(data: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_bytes(headers: dict[str, str], block: bytes) -> bytes:
    """A record as a gzip member."""
    fields = headers | {"WARC-Block-Digest": f"sha1:{digest(block)}", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    squeeze = zlib.compressobj(6, zlib.DEFLATED, 31)
    return squeeze.compress(head.encode() + block + b"\r\n\r\n") + squeeze.flush()


def page_record(page_id: int | None, url: str | None, html: str | None, refers_to: int | None) -> bytes:
    """A response with the page's HTML, or a revisit of another page's response with an equal payload."""
    payload = (html or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    name = lambda i: f"<{_ID}{'' if i is None else i}>"
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": name(page_id), "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": quote(url or "", safe="%/:=&?~#+!$,;'@()*[]"), "Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": f"sha1:{digest(payload)}",
    }
    if refers_to is None:
        return record_bytes(headers, http + payload)
    return record_bytes(headers | {"WARC-Refers-To": name(refers_to), "WARC-Profile": _PROFILE}, http)


def read_records(source: BinaryIO) -> Iterator[Record]:
    """Records of an archive in order. A cut-off or altered archive raises ValueError."""
    data = b""
    while True:
        data = data or source.read(_READ)
        if not data:
            return
        member, out, head, need = zlib.decompressobj(31), bytearray(), None, None
        while not member.eof:
            piece = member.decompress(data, _READ)
            out += piece
            data = member.unconsumed_tail
            if head is None and (end := out.find(b"\r\n\r\n")) >= 0:
                version, *lines = out[:end].decode().split("\r\n")
                if not version.startswith("WARC/"):
                    raise ValueError(f"not a WARC record: {version[:40]!r}")
                head = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in lines)
                need = int(head["Content-Length"])
                del out[: end + 4]
            if not (data or piece or member.eof):
                data = source.read(_READ)
                if not data:
                    raise ValueError("the archive ends within a record")
        data = member.unused_data
        if head is None or len(out) != need + 4 or out[need:] != b"\r\n\r\n":
            raise ValueError("a record's length differs from what it states")
        block = bytes(out[:need])
        if (stated := head.get("WARC-Block-Digest")) and stated != f"sha1:{digest(block)}":
            raise ValueError(f"wrong block digest in {head.get('WARC-Record-ID')}")
        yield Record(head, block)


def write_pages(pages: DataFrame, folder: str, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """Write a record for each row of ``pages`` below the shared ``folder``; returns the archives' paths.

    Of pages with equal payloads the one with the smallest id is stored, and the others refer to
    it. Repeated rows of that id are stored each time. Null HTML is an empty payload. A page
    without an id is stored, unless one with an id has the same payload.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", "url", "html", F.when(F.octet_length(html) >= least_bytes, F.sha1(html)).alias("digest"))
    first = rows.groupBy(F.col("digest").alias("same")).agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    rows = rows.join(first, F.col("digest") == F.col("same"), "left")
    rows = rows.select("page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))

    def archived(batches):
        files, path = file_system(folder)
        out, name, size = None, "", 0
        for b in batches:
            for row in zip(*(c.to_pylist() for c in b.columns)):
                if out is None:
                    name, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = files.open_output_stream(f"{path}/{name}", compression=None)
                size += out.write(record := page_record(*row)) or len(record)
                if size > ARCHIVE_BYTES:
                    out.close()
                    yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"]})
                    out = None
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"]})

    return written(rows.mapInArrow(archived, "archive string"), "archives")


_RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def read_pages(archives: DataFrame) -> DataFrame:
    """The records of all archives. ``payload`` is null for revisits; its length and digest are not."""
    number = lambda text: int(m[1]) if (m := re.fullmatch(rf"<{_ID}(-?\d+)>", text or "")) else None

    def records(batches):
        for b in batches:
            for archive in b.column(0).to_pylist():
                files, path = file_system(archive)
                rows, size = [], 0
                with files.open_input_stream(path, compression=None) as source:
                    for head, block in read_records(source):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        length = int(re.search(rb"Content-Length: (\d+)", http)[1])
                        stated, is_response = head["WARC-Payload-Digest"].removeprefix("sha1:"), head["WARC-Type"] == "response"
                        if is_response and (len(payload) != length or digest(payload) != stated):
                            raise ValueError(f"wrong payload in {head['WARC-Record-ID']}")
                        rows.append((number(head["WARC-Record-ID"]), head["WARC-Target-URI"], head["WARC-Type"], number(head.get("WARC-Refers-To")), length, stated, payload if is_response else None))
                        size += len(payload) + 500
                        if size > 8 << 20:
                            yield _batch(rows)
                            rows, size = [], 0
                if rows:
                    yield _batch(rows)

    return archives.repartition(max(1, archives.count())).mapInArrow(records, _RECORD)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    names, types = zip(*(field.split() for field in _RECORD.split(", ")))
    return pa.RecordBatch.from_arrays([pa.array(column, kinds[kind]) for column, kind in zip(zip(*rows), types)], list(names))


def archive_report(pages: DataFrame) -> DataFrame:
    """Archive all pages, read the archives back and tell what each record holds."""
    archives = write_pages(pages, scratch_folder(pages.sparkSession, "warc"))
    return read_pages(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
