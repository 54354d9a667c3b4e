"""WARC archives of web pages, read back through an index of byte ranges.

Writing tasks put compressed records into archive files and return one index row per record. A
reader selects index rows first, sorts them by file and offset, and fetches neighbouring
records with one read.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import shuffle_partitions

#: Payloads under this many bytes are always stored in full.
SMALLEST_REVISIT = 100
#: Unselected bytes that a read may skip over, and the most that one read fetches beyond its first record.
GAP, SPAN = 128 * 1024, 8 * 1024 * 1024

_INDEX = pa.schema(
    [("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("page_id", pa.int64()), ("url", pa.string()), ("digest", pa.string())]
)
_INDEX_SQL = "file string, offset long, length long, page_id long, url string, digest string"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_bytes(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One gzip member holding a response record, or a revisit record of an earlier response."""
    url = (url or f"urn:page:{page_id}").translate({c: f"%{c:02X}" for c in (*range(33), 127)})
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {url}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    packer = zlib.compressobj(4, wbits=31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def parse_record(member: bytes) -> dict:
    """The fields and payload of a record; fails if the payload does not match its digest."""
    head, _, rest = zlib.decompress(member, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(http.lower().partition(b"content-length: ")[2].split(b"\r\n")[0])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    full = fields["WARC-Type"] == "response"
    if full and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"record {fields['WARC-Record-ID']}: the payload does not match its digest")
    page = lambda name: int(fields[name].strip("<>").rpartition(":")[2]) if name in fields else None
    return {
        "page_id": page("WARC-Record-ID"),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload if full else None,
    }


def file_system(folder: str) -> tuple:
    """The file system of a URI and the path in it; Hadoop's names of S3 are understood."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Write a record per page below ``folder`` and return the index, which is also stored there.

    Of pages with equal payloads of at least 100 bytes, that with the smallest id is stored in full
    and the others as revisits of it. A null payload is empty. Rows that repeat an id and payload
    are stored alike. ``folder`` is a URI that all executors can write to; a task that runs twice
    writes two files, of which the index names one. Ids must be whole numbers and not null.
    """
    payload = F.coalesce(payload_col, F.lit(""))
    pages = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    digests = pages.where(F.octet_length("payload") >= SMALLEST_REVISIT).select("page_id", F.sha2("payload", 256).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = digests.join(firsts, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()
    typed = pages.withColumn("digest", F.sha2("payload", 256)).join(revisits, ["page_id", "digest"], "left")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = file_system(folder)
        name, offset, out = f"{uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            rows = []
            for page_id, url, text, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    system.create_dir(path, recursive=True)
                    out = system.open_output_stream(f"{path}/{name}", compression=None)
                member = record_bytes(page_id, url, text.encode(), digest, refers_to, date)
                out.write(member)
                rows.append((name, offset, len(member), page_id, url, digest))
                offset += len(member)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _INDEX, strict=True)], schema=_INDEX)
        if out is not None:
            out.close()

    typed.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(write, _INDEX_SQL).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that the given index rows point to, with verified payloads (null for revisits)."""
    schema = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
        + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
    )
    sql = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"

    def ranges(rows: Iterator[tuple[str, int, int]]) -> Iterator[list[tuple[str, int, int]]]:
        """Neighbouring records that one read fetches."""
        own: list[tuple[str, int, int]] = []
        for file, offset, length in rows:
            if own and (file != own[0][0] or offset - sum(own[-1][1:]) > GAP or offset + length - own[0][1] > SPAN):
                yield own
                own = []
            own.append((file, offset, length))
        if own:
            yield own

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = file_system(folder)
        open_name, source = None, None
        for own in ranges(row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True)):
            if own[0][0] != open_name:
                if source is not None:
                    source.close()
                open_name, source = own[0][0], system.open_input_file(f"{path}/{own[0][0]}")
            start = own[0][1]
            data = source.read_at(sum(own[-1][1:]) - start, start)
            yield pa.RecordBatch.from_pylist([parse_record(data[o - start : o - start + n]) for _, o, n in own], schema=schema)
        if source is not None:
            source.close()

    wanted = index.select("file", "offset", "length")
    wanted = wanted.repartitionByRange(shuffle_partitions(index.sparkSession), "file", "offset").sortWithinPartitions("file", "offset")
    return wanted.mapInArrow(read, sql)
