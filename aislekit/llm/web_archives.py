"""Web archives: writing pages as WARC files and reading such files in parts.

Writers put each record into a gzip member of its own.  Of pages with equal
payloads one is stored; the others are revisit records that refer to it.

Readers split files at any byte.  A task looks for the gzip signature from its
first byte on, decodes what follows, and accepts the place only if a WARC
header comes out; from there it reads record by record.  It owns the records
that begin inside its range and reads past the range's end to finish the last
one.  A damaged record is skipped by looking for the next signature.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislekit.llm.stored import stored
from aislekit.llm.workers import tidy
from aislekit.sources.files import fresh_run_dir

SIGNATURE = b"\x1f\x8b\x08"
#: Bytes of a file that one range covers, bytes read at a time, and bytes decoded at a time.
RANGE_BYTES = 16 << 20
BLOCK_BYTES = 1 << 20
DECODED_BYTES = 1 << 14
#: Tasks that read archives; with more ranges, each task reads several.
MOST_TASKS = 50_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary, record_id string, refers_to_id string"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, response_id: int | None, revisit: bool, date: str) -> bytes:
    """One record.  A revisit keeps the response's HTTP header, with its length, but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    name = lambda number: f"<urn:page:{'' if number is None else number}>"
    fields = [f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {name(page_id)}", f"WARC-Date: {date}"]
    if url is not None:
        fields.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url))
    if revisit:
        fields += [f"WARC-Refers-To: {name(response_id)}", f"WARC-Profile: {REVISIT_PROFILE}"]
    fields += [f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(["WARC/1.1", *fields, "", ""]).encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of one record, from any writer.

    The payload is the body of an HTTP message and the whole block of other
    records.  ``page_id`` and ``refers_to`` are the numbers that ``warc_record``
    gave, and null for other names.  A revisit's payload size and digest are null where it doesn't state them."""
    head, _, rest = record.partition(b"\r\n\r\n")
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")[1:]
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    length = fields.get("content-length", "")
    block = rest[: int(length)] if re.fullmatch("[0-9]{1,18}", length) else rest.removesuffix(b"\r\n\r\n")
    kind = fields.get("warc-type", "").lower()
    revisit = kind == "revisit"
    http, payload = b"", block
    if revisit or fields.get("content-type", "").lower().startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
    stated = re.search(rb"(?im)^content-length:[ \t]*([0-9]{1,18})[ \t]*\r?$", http)
    digest = fields.get("warc-payload-digest", "")
    return {
        "page_id": page_number(fields.get("warc-record-id")), "url": fields.get("warc-target-uri"),
        "payload_bytes": (int(stated[1]) if stated else None) if revisit else len(payload),
        "payload_digest": (digest.removeprefix("sha1:") or None) if revisit else payload_digest(payload),
        "record_type": kind or None, "refers_to": page_number(fields.get("warc-refers-to")), "payload": None if revisit else payload,
        "record_id": fields.get("warc-record-id"), "refers_to_id": fields.get("warc-refers-to"),
    }


def page_number(name: str | None) -> int | None:
    """The number in a record's name, if ``warc_record`` made it."""
    found = re.fullmatch(r"<urn:page:(-?[0-9]{1,19})>", name or "")
    return int(found[1]) if found else None


def write_archives(pages: DataFrame, folder: str | None = None, least_bytes: int = 0, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC files and return their table
    (path, bytes, records).

    Of pages whose payloads are equal and have ``least_bytes`` or more, that
    with the largest page_id is the response and the others revisit it; rows
    that repeat this page_id are responses too.  A null html is an empty
    payload.  Rows without a page_id are written without a number and refer to
    a numbered page if there is one.  ``folder`` must be shared storage; a new one
    below the output root is the default.  A task that runs again writes new files, and
    the returned table lists only those of successful tasks."""
    folder = folder or fresh_run_dir(pages.sparkSession, "corpus/archives")
    page = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).withColumn("digest", F.sha1("payload"))
    first = page.groupBy("digest").agg(F.max("page_id").alias("response_id"))
    same = F.length("payload") >= least_bytes
    records = page.join(first, "digest").select("page_id", "url", "payload", "response_id", (same & ~F.col("page_id").eqNullSafe(F.col("response_id"))).alias("revisit"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, count, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0, 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for row in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "response_id", "revisit"))):
                    member = gzip.compress(warc_record(*(v.as_py() for v in row), date), 6, mtime=0)
                    out.write(member)
                    count, size = count + 1, size + len(member)
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder.rstrip('/')}/{name}"]), pa.array([size]), pa.array([count])], names=["path", "bytes", "records"])

    return stored(records.mapInArrow(tidy(write), "path string, bytes long, records long"), "archive-files")


class Members:
    """The WARC records that begin inside a byte range of a file."""

    def __init__(self, file: BinaryIO, begin: int, end: int) -> None:
        self.file, self.end = file, end
        self.at, self.held, self.first = begin, b"", 0  # the byte at ``at`` is ``held[first]``
        file.seek(begin)

    def _more(self) -> bool:
        block = self.file.read(BLOCK_BYTES)
        self.held, self.first = self.held[self.first :] + block, 0
        return bool(block)

    def _skip(self, count: int) -> None:
        self.at, self.first = self.at + count, self.first + count

    def _find(self) -> bool:
        """Go to the next signature that begins inside the range."""
        while self.at < self.end:
            found = self.held.find(SIGNATURE, self.first)
            if found >= 0:
                self._skip(found - self.first)
                return self.at < self.end
            self._skip(max(0, len(self.held) - self.first - len(SIGNATURE) + 1))
            if not self._more():
                return False
        return False

    def _decoded(self) -> tuple[bytes, int] | None:
        """The record that begins here and its compressed length, or None if there is none."""
        member, parts, used, first = zlib.decompressobj(31), [], 0, b""
        while not member.eof:
            if self.first + used == len(self.held) and not self._more():
                return None
            block = self.held[self.first + used : self.first + used + DECODED_BYTES]
            try:
                parts.append(member.decompress(block))
            except zlib.error:
                return None
            used += len(block) - len(member.unused_data)
            if len(first) < 5:
                first += parts[-1][:5]
                if not first.startswith(b"WARC/"[: len(first)]):
                    return None
        return (b"".join(parts), used) if first.startswith(b"WARC/") else None

    def __iter__(self) -> Iterator[bytes]:
        while self._find():
            found = self._decoded()
            if found:
                self._skip(found[1])
                yield found[0]
            else:
                self._skip(1)


def read_archives(files: DataFrame, range_bytes: int = RANGE_BYTES, payloads: bool = True) -> DataFrame:
    """The records of WARC files (path, bytes), read in ranges of ``range_bytes``.

    Files may come from any writer that compresses each record on its own;
    ``record_type`` tells pages from requests, metadata and descriptions of the file.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) describe the full
    payload, for revisits too, whose own ``payload`` is null.  With
    ``payloads`` false, no payload is returned.  Bytes that are no record are
    skipped; an empty file has no records."""
    begins = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(range_bytes).cast("long")))
    ranges = files.select("path", begins.alias("begin"))
    # The rows are tiny but stand for much work, so their number, not their size, sets the tasks.
    ranges = ranges.repartition(min(max(ranges.count(), 1), MOST_TASKS))
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
                        ("record_id", pa.string()), ("refers_to_id", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, begin in ((r["path"], r["begin"]) for b in batches for r in b.to_pylist()):
            store, name = fs.FileSystem.from_uri(path)
            rows, size = [], 0
            with store.open_input_file(name) as file:
                for record in Members(file, begin, begin + range_bytes):
                    row = parse_record(record)
                    rows.append(row if payloads else row | {"payload": None})
                    size += len(record) if payloads else 0
                    if size > BLOCK_BYTES * 8 or len(rows) >= 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

    return ranges.mapInArrow(tidy(read), RECORD_SCHEMA)
