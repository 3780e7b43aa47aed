"""WARC archives: writing pages as gzip members and reading them back record by record.

Each record is a gzip member of its own. The reader inflates an archive piece
by piece, frames records by their content length and checks their digests, so
it never holds more than one record. Archives lie on shared storage and are
opened through Arrow's file systems, one archive a task.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.session import fresh_work_dir, write_and_reread

CHUNK = 1 << 18
BATCH_BYTES = 16 << 20


def _opened(uri: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(re.sub(r"^(file:)?/+", "file:///", uri))


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None = None,
           date: str = "1970-01-01T00:00:00Z") -> bytes:
    """One WARC record: a response, or a revisit of ``refers_to`` that leaves its payload out.

    Both keep the HTTP header, whose Content-Length and the record's payload
    digest describe the full payload.
    """
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
             "\r\n\r\n").encode()
    head = {"WARC-Type": "response", "WARC-Record-ID": f"<urn:page:{page_id}>", "WARC-Date": date,
            "WARC-Target-URI": quote(url or f"urn:page:{page_id}", safe=":/?#[]@!$&'()*+,;=%~"),
            "WARC-Payload-Digest": f"sha1:{_digest(payload)}"}
    if refers_to is None:
        block += payload
    else:
        head |= {"WARC-Type": "revisit", "WARC-Refers-To": f"<urn:page:{refers_to}>",
                 "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head |= {"WARC-Block-Digest": f"sha1:{_digest(block)}", "Content-Type": "application/http;msgtype=response",
             "Content-Length": str(len(block))}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def _members(file: BinaryIO) -> Iterator[Iterator[bytes]]:
    """For each gzip member its inflated pieces; a member must be read to its end before the next."""
    rest = file.read(CHUNK)
    while rest:
        inflate = zlib.decompressobj(wbits=31)

        def pieces() -> Iterator[bytes]:
            nonlocal rest
            while not inflate.eof:
                if not rest and not (rest := file.read(CHUNK)):
                    raise ValueError("the archive ends within a record")
                yield inflate.decompress(rest, CHUNK)
                rest = inflate.unconsumed_tail or inflate.unused_data

        yield pieces()
        rest = rest or file.read(CHUNK)


def _headers(lines: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in lines.decode("utf-8", "replace").split("\r\n")[1:])


def read_records(file: BinaryIO) -> Iterator[dict]:
    """Records of a gzipped WARC file in order: its headers, HTTP headers and payload (None in a revisit).

    Raises ValueError where an archive is cut off, a length doesn't fit or a
    digest doesn't match.
    """
    for member in _members(file):
        data = bytearray()
        while (cut := data.find(b"\r\n\r\n")) < 0:
            piece = next(member, None)
            if piece is None:
                raise ValueError("a record has no complete header")
            data += piece
        head = _headers(bytes(data[:cut]))
        length = int(head["Content-Length"])
        for piece in member:
            data += piece
        block = bytes(data[cut + 4:cut + 4 + length])
        if len(data) != cut + 4 + length + 4 or data[-4:] != b"\r\n\r\n":
            raise ValueError(f"{head.get('WARC-Record-ID')}: the content length doesn't fit")
        if head.get("WARC-Block-Digest", "") != f"sha1:{_digest(block)}":
            raise ValueError(f"{head.get('WARC-Record-ID')}: the block digest doesn't match")
        http, _, payload = block.partition(b"\r\n\r\n")
        revisit = head["WARC-Type"] == "revisit"
        if not revisit and head["WARC-Payload-Digest"] != f"sha1:{_digest(payload)}":
            raise ValueError(f"{head.get('WARC-Record-ID')}: the payload digest doesn't match")
        yield {"head": head, "http": _headers(http), "payload": None if revisit else payload}


def revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Pages whose payload equals that of a page with a smaller id: (page_id, refers_to).

    Payloads below ``min_bytes`` are left out. Only ids and digests are shuffled.
    """
    html = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    digests = pages.where(F.octet_length(html) >= min_bytes).select("page_id", F.sha1(html).alias("_digest"))
    first = (digests.groupBy("_digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("_last"))
             .where(F.col("_last") > F.col("refers_to")).drop("_last"))
    return digests.join(first, "_digest").where("page_id > refers_to").select("page_id", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str | None = None, min_bytes: int = 0, level: int = 6) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html): (path, records) of the archives.

    The html in UTF-8 is the payload, a null one is empty. Of equal payloads of
    ``min_bytes`` or more, the smallest page_id is a response and the others
    revisit it; rows that repeat that page_id are responses too. Each partition
    writes an archive under a name of its own and moves it to its place when
    complete, so a repeated task leaves the same file.
    """
    out = (folder or fresh_work_dir(pages.sparkSession, "warc")).rstrip("/")
    known = write_and_reread(revisits(pages, min_bytes), "revisits")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, n = TaskContext.get(), 0
        name = f"{out}/pages-{task.partitionId():06d}.warc.gz"
        system, part = _opened(f"{name}.{task.taskAttemptId()}")
        final = _opened(name)[1]
        system.create_dir(final.rpartition("/")[0])
        with system.open_output_stream(part, compression=None) as file:
            for batch in batches:
                for page_id, url, html, first in zip(*batch.columns):
                    gzip = zlib.compressobj(level, wbits=31)
                    data = record(page_id.as_py(), url.as_py(), html.as_py() or b"", first.as_py())
                    file.write(gzip.compress(data) + gzip.flush())
                    n += 1
        if system.get_file_info(final).type == pafs.FileType.NotFound:
            system.move(part, final)
        else:  # an earlier attempt of this task has finished it
            system.delete_file(part)
        yield pa.RecordBatch.from_pydict({"path": [name], "records": pa.array([n], pa.int64())})

    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("binary").alias("html"))
    return write_and_reread(rows.join(known, "page_id", "left").select("page_id", "url", "html", "refers_to")
                            .mapInArrow(run, "path string, records bigint"), "warc_files")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Read every record of the archives named in ``path``.

    Returns page_id, url, record_type, refers_to, payload_bytes, payload_digest
    and, if asked for, payload (null in a revisit). Length and digest are those
    of the full payload.
    """
    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest"]
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        *[("payload", pa.binary())] * payloads])

    def page(urn: str | None) -> int | None:
        return int(urn.removeprefix("<urn:page:").removesuffix(">")) if urn else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p.as_py() for b in batches for p in b.column(0)):
            system, name = _opened(path)
            rows, held = [], 0
            with system.open_input_stream(name, compression=None) as file:
                for r in read_records(file):
                    head = r["head"]
                    rows.append(dict(zip(names, (
                        page(head["WARC-Record-ID"]), head["WARC-Target-URI"], head["WARC-Type"],
                        page(head.get("WARC-Refers-To")), int(r["http"]["Content-Length"]),
                        head["WARC-Payload-Digest"].removeprefix("sha1:")))) | {"payload": r["payload"]})
                    held += len(r["payload"] or b"") * payloads + 200
                    if held >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    spread = archives.select("path").repartition(max(1, archives.count()))
    return spread.mapInArrow(run, ", ".join(f"{c} bigint" if c in ("page_id", "refers_to", "payload_bytes")
                                            else f"{c} string" for c in names) + ", payload binary" * payloads)
