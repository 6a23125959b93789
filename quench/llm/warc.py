"""Web archives: writing pages as WARC records, and reading archives that may be damaged.

Records are written as gzip members of their own.  Pages with equal payloads are
stored once; the others become revisit records that refer to it.  The reader
checks every member and record.  Where a check fails, it looks for the next
place at which a valid member or a version line begins, goes on from there, and
reports the bytes between as a gap.  It does so within the content of members
too, and takes the records that a broken member gives before its error.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quench.llm.frames import stored

#: A gzip member ends in the size of its content as four bytes, the last of which is 0 below this size.  Spark's text
#: writer ends each row with a separator, so that byte is left to it.
SEPARATED = 1 << 24
EMPTY_MEMBER = zlib.compressobj(1, zlib.DEFLATED, 31).flush()
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FIELDS = (
    "file string, offset long, length long, type string, record_id string, refers_to string, uri string, "
    "payload_digest string, payload_bytes long, payload binary, problem string"
)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page: int, uri: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzip member without its last byte, which is 0."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page}>",
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri or "urn:unknown"),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        head |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    record = b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    member = packer.compress(record) + packer.flush()
    return (member if len(record) < SEPARATED else member + EMPTY_MEMBER)[:-1]


def write_archives(
    pages: DataFrame,
    path: str,
    page_id: str = "page_id",
    uri: str = "url",
    payload: str = "html",
    least_bytes: int = 0,
    per_file: int = 2000,
) -> None:
    """Write a record for every row of ``pages`` into archives of ``per_file`` records under ``path``.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    largest ``page_id`` is the response and the others revisit it.  A null
    payload is empty.  ``page_id`` is an integer, unique and not null.
    """
    rows = pages.select(
        F.col(f"`{page_id}`").cast("long").alias("page"),
        F.col(f"`{uri}`").cast("string").alias("uri"),
        F.coalesce(F.col(f"`{payload}`").cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("key", F.sha1("payload"))
    copies = rows.where(F.octet_length("payload") >= least_bytes).groupBy("key")
    copies = copies.agg(F.max("page").alias("first"), F.count("*").alias("n")).where("n > 1")
    rows = rows.join(stored(copies.select("key", "first"), "copies"), "key", "left")
    rows = rows.select("page", "uri", "payload", F.when(F.col("first") > F.col("page"), F.col("first")).alias("first"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def pack(batches):
        for batch in batches:
            for at in range(0, len(batch), 100):
                part = batch.slice(at, 100).to_pylist()
                made = [_record(r["page"], r["uri"], r["payload"], r["first"], date) for r in part]
                yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["member"])

    members = rows.mapInArrow(pack, "member binary").select(F.col("member").cast("string").alias("member"))
    members.write.option("lineSep", "\0").option("maxRecordsPerFile", per_file).text(path)


def _member(data: bytes, at: int) -> tuple[bytes, int, str | None]:
    """Content of the gzip member at ``at``, where it ends, and its problem: if it has one, what comes before that."""
    unpack, out, step = zlib.decompressobj(31), [], 65536
    start, problem = at, None
    while not unpack.eof:
        if at >= len(data):
            return b"".join(out), len(data), problem or "member is cut off"
        try:
            out.append(unpack.decompress(data[at : at + step]))
            at += step
        except zlib.error as error:
            if step == 1:
                return b"".join(out), at, str(error)
            # A failed call gives nothing, so the bytes of this one are taken singly, from the state before it.
            unpack, step, problem = zlib.decompressobj(31), 1, str(error)
            for k in range(start, at, 65536):
                unpack.decompress(data[k : k + 65536])
    return b"".join(out), min(at, len(data)) - len(unpack.unused_data), None


def _differs(digest: str, payload: bytes) -> bool:
    """Whether ``digest``, as in ``sha1:...``, isn't the payload's; an unknown algorithm can't tell."""
    algorithm, _, value = digest.partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha224", "sha256", "sha384", "sha512"):
        return False
    own = hashlib.new(algorithm, payload, usedforsecurity=False).digest()
    return value.lower().rstrip("=") not in (own.hex(), base64.b32encode(own).decode().lower().rstrip("="))


def _parse(data: bytes, at: int) -> tuple[dict, int]:
    """The record at ``at`` and where it ends; ValueError if a check fails."""
    stop = data.find(b"\r\n\r\n", at) if data.startswith(b"WARC/1.", at) else -1
    if stop < 0:
        raise ValueError("no record header")
    lines = data[at:stop].decode("utf-8", "replace").split("\r\n")[1:]
    head = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    if not head.get("content-length", "").isdecimal():
        raise ValueError("no content length")
    start, end = stop + 4, stop + 4 + int(head["content-length"])
    if data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("record is cut off or longer than its content length")
    block = data[start:end]
    http, _, payload = block.partition(b"\r\n\r\n") if "application/http" in head.get("content-type", "") else (b"", b"", block)
    digest = head.get("warc-payload-digest", "")
    size = len(payload)
    if head.get("warc-type") == "revisit":
        told = re.search(rb"(?im)^content-length:\s*(\d+)", http)
        size, payload = int(told[1]) if told else None, None
    elif _differs(digest, payload):
        raise ValueError("payload differs from its digest")
    name = lambda x: x.strip("<>") if x else None
    return {
        "type": head.get("warc-type"), "record_id": name(head.get("warc-record-id")),
        "refers_to": name(head.get("warc-refers-to")), "uri": head.get("warc-target-uri"),
        "payload_digest": digest.removeprefix("sha1:") or None, "payload_bytes": size, "payload": payload,
    }, end + 4


def _content(data: bytes) -> Iterator[dict]:
    """Every valid record of a member's content, and a row of type ``gap`` for each range between them."""
    at, problem = 0, None
    while at < len(data):
        try:
            record, end = _parse(data, at)
        except ValueError as error:
            problem = problem or str(error)
            following = data.find(b"WARC/1.", at + 1)
            at = following if following >= 0 else len(data)
            continue
        if problem:
            yield {"type": "gap", "problem": problem}
            problem = None
        yield record
        at = end
    if problem:
        yield {"type": "gap", "problem": problem}


def salvage(data: bytes) -> Iterator[dict]:
    """Every valid record of an archive, compressed by member or not, and a row of type ``gap`` for all other bytes.

    Records and gaps in the content of a member have the member's offset and length.
    Records from a broken member carry its problem, and a gap from its start follows them.
    """
    at, bad, problem = 0, None, None
    start = re.compile(rb"\x1f\x8b\x08|WARC/1\.")
    while at < len(data):
        broken, further = None, at + 1
        if data.startswith(b"\x1f\x8b", at):
            content, end, broken = _member(data, at)
            rows = _content(content)
        else:
            try:
                record, end = _parse(data, at)
                rows = iter([record])
            except ValueError as error:
                rows, end, broken = iter([]), at, str(error)
        ahead = list(islice(rows, 2))  # a gap and a record, if there is a record
        valid = any(r["type"] != "gap" for r in ahead)
        if bad is not None and (valid or not (broken or ahead)):
            yield {"offset": bad, "length": at - bad, "type": "gap", "problem": problem}
            bad = None
        if valid:
            for row in chain(ahead, rows):
                if not broken:
                    yield {"offset": at, "length": end - at, **row}
                elif row["type"] != "gap":
                    yield {"offset": at, "length": end - at, **row, "problem": broken}
        if valid or not broken:
            further = end
        if broken or (ahead and not valid):
            if bad is None:
                bad, problem = at, broken or ahead[0]["problem"]
            following = start.search(data, further)
            further = following.start() if following else len(data)
        at = further
    if bad is not None:
        yield {"offset": bad, "length": len(data) - bad, "type": "gap", "problem": problem}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives under ``path``, and their damaged ranges as rows of type ``gap``.

    A gap has the range's file, offset and length, and the problem that was met
    first.  An empty file has no rows.
    """
    schema = pa.schema([
        (n, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[t])
        for n, t in (f.split() for f in FIELDS.split(", "))
    ])

    def run(batches):
        for batch in batches:
            for file, content in zip(batch.column("path"), batch.column("content"), strict=True):
                name, rows = file.as_py(), []
                for row in salvage(content.as_py()):
                    rows.append({"file": name, **row})
                    if len(rows) == 200:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, FIELDS)
