"""WARC archives of web pages: a writer that stores equal payloads once, and a salvage reader.

Each page becomes one gzip member holding one record, so archives can be read from any
member on. Of pages with equal payloads the one with the smallest id is a ``response``; the
others are ``revisit`` records that refer to it and carry no payload. Payloads
smaller than a limit are always stored.

The reader checks every record: compression, version line, lengths and payload digest. After a
failed check it searches for the next gzip member or version line that starts a valid
record, reports the bytes between as a gap, and goes on from there. A gzip member may hold several
records: the first found has the member's offset and length, the others its offset and length 0. Records
before the damage in a member come back too, with length 0; the gap after them has the length.

A null html is an empty payload. A null id gets a random record id, is never referred to, and
comes back null; repeated rows of the smallest id are all responses. Control characters in a url
are percent-encoded. Other columns are ignored.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import stored
from starloom.llm.token_files import open_folder
from starloom.session import new_run_dir

CHUNK = 1 << 20
START = re.compile(rb"\x1f\x8b\x08|WARC/1\.\d\r\n")
LONGEST_START = 10
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNSAFE = re.compile(r"[\x00-\x20\x7f]")
PAGE = "urn:x-page:"
RECORDS = ("file string, offset long, length long, problem string, page_id long, url string, record_type string, "
           "refers_to long, payload_bytes long, payload_digest string, payload binary")


class Damaged(ValueError):
    """The bytes at an offset are no valid record; ``readable`` holds the records found before the damage."""

    def __init__(self, problem: str, readable: Sequence[Record] = ()):
        super().__init__(problem)
        self.readable = readable


@dataclass
class Record:
    headers: dict[str, str]
    body: bytes
    payload: bytes = field(default=b"")
    payload_bytes: int = 0
    confirmed: bool = False  # the payload matches its digest


@dataclass
class Gap:
    problem: str


def digest_of(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member; a revisit keeps the HTTP headers but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    body = http.encode() + (payload if refers_to is None else b"")
    name = f"urn:uuid:{uuid.uuid4()}" if page_id is None else f"{PAGE}{page_id}"
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{name}>",
             f"WARC-Date: {date}", "Content-Type: application/http; msgtype=response",
             f"WARC-Payload-Digest: sha1:{digest_of(payload)}", f"Content-Length: {len(body)}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        lines += [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: <{PAGE}{refers_to}>"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", 6, mtime=0)


class SalvageReader:
    """Reads records from a seekable source, past any damage."""

    def __init__(self, source):
        self.source = source
        self.size = source.seek(0, 2)

    def _at(self, offset: int, size: int = CHUNK) -> bytes:
        self.source.seek(offset)
        return self.source.read(size)

    def __iter__(self) -> Iterator[tuple[int, int, Record | Gap]]:
        """(offset, length, record or gap), covering every byte of the source once."""
        offset = 0
        while offset < self.size:
            try:
                found, end = self._records(offset)
                yield from self._placed(offset, end, found)
            except Damaged as problem:
                end, found = self._recover(offset + 1)
                for record in problem.readable:
                    yield offset, 0, record
                yield offset, end - offset, Gap(str(problem))
                if found is not None:
                    records, after = found
                    yield from self._placed(end, after, records)
                    end = after
            offset = end

    @staticmethod
    def _placed(offset: int, end: int, found: list[Record | Gap]) -> Iterator[tuple[int, int, Record | Gap]]:
        for at, one in enumerate(found):
            yield offset, 0 if at else end - offset, one

    def _recover(self, offset: int) -> tuple[int, tuple[list[Record | Gap], int] | None]:
        """The next offset that starts a valid record, and what is found there."""
        while offset < self.size:
            chunk = self._at(offset)
            for match in START.finditer(chunk):
                try:
                    return offset + match.start(), self._records(offset + match.start())
                except Damaged as problem:
                    if problem.readable:
                        return offset + match.start(), None
            offset += max(len(chunk) - LONGEST_START, 1) if offset + len(chunk) < self.size else len(chunk)
        return self.size, None

    def _records(self, offset: int) -> tuple[list[Record | Gap], int]:
        start = self._at(offset, LONGEST_START)
        if start[:3] == b"\x1f\x8b\x08":
            data, end = self._member(offset)
            return parse_records(data), end
        if not start.startswith(b"WARC/1."):
            raise Damaged("neither a gzip member nor a version line")
        record, end = self._plain(offset)
        return [record], end

    def _member(self, offset: int) -> tuple[bytes, int]:
        inflate, out, at = zlib.decompressobj(31), [], offset
        while not inflate.eof:
            chunk, before = self._at(at), inflate.copy()
            if not chunk:
                raise Damaged("the gzip member is cut off", records_before(b"".join(out)))
            try:
                out.append(inflate.decompress(chunk))
            except zlib.error as problem:
                out += inflated_before(before, chunk)
                # The damage may lie before the point where it shows, so only confirmed records count.
                whole = [record for record in records_before(b"".join(out)) if record.confirmed]
                raise Damaged(f"the gzip member is broken: {problem}", whole) from None
            at += len(chunk)
        return b"".join(out), at - len(inflate.unused_data)

    def _plain(self, offset: int) -> tuple[Record, int]:
        data = self._at(offset)
        headers, body = parse_headers(data)
        wanted = body + length_of(headers) + 4
        if wanted > len(data):
            if self._at(offset + wanted - 4, 4) != b"\r\n\r\n":  # a wrong length must not fill the memory
                raise Damaged("the record does not end where its length says")
            data = self._at(offset, wanted)
        record, used = parse_record(data)
        return record, offset + used


def inflated_before(inflate, chunk: bytes) -> Iterator[bytes]:
    """What can be decompressed of a chunk up to its damage."""
    try:
        for at in range(len(chunk)):
            yield inflate.decompress(chunk[at:at + 1])
    except zlib.error:
        return


def records_before(data: bytes) -> list[Record]:
    """The whole records at the start of data that ends too early."""
    found, at = [], 0
    try:
        while at < len(data):
            record, at = parse_record(data, at)
            found.append(record)
    except Damaged:
        pass
    return found


def parse_headers(data: bytes, at: int = 0) -> tuple[dict[str, str], int]:
    end = data.find(b"\r\n\r\n", at)
    if not data.startswith(b"WARC/1.", at) or end < 0:
        raise Damaged("no complete record header")
    headers: dict[str, str] = {}
    for line in data[at:end].decode("utf-8", "replace").split("\r\n")[1:]:
        name, colon, value = line.partition(":")
        name = name.strip().lower()
        # Only this field may come twice; any other sign of a second header means the first was cut off.
        if not colon or name in headers and name != "warc-concurrent-to":
            raise Damaged("the record header is broken")
        headers[name] = value.strip()
    return headers, end + 4


def length_of(headers: dict[str, str]) -> int:
    length = headers.get("content-length", "")
    if not (length.isascii() and length.isdigit()):
        raise Damaged("the record has no length")
    return int(length)


def parse_records(data: bytes) -> list[Record | Gap]:
    """All records of a decompressed member, and a gap for each unreadable stretch; at least one record."""
    found, at, problem = [], 0, None
    while at < len(data):
        try:
            record, at = parse_record(data, at)
            found.append(record)
        except Damaged as damage:
            if not found or isinstance(found[-1], Record):
                found.append(Gap(str(damage)))
            problem = problem or damage
            following = data.find(b"WARC/1.", at + 1)
            at = following if following >= 0 else len(data)
    if not any(isinstance(one, Record) for one in found):
        raise problem or Damaged("the gzip member is empty")
    return found


def parse_record(data: bytes, at: int = 0) -> tuple[Record, int]:
    """The record that starts at ``at``, and where it ends."""
    headers, start = parse_headers(data, at)
    end = start + length_of(headers)
    if data[end:end + 4] != b"\r\n\r\n":
        raise Damaged("the record does not end where its length says")
    record = Record(headers, data[start:end])
    if "http" in headers.get("content-type", ""):
        http, _, record.payload = record.body.partition(b"\r\n\r\n")
        said = re.search(rb"(?im)^content-length: *(\d+)", http)
        record.payload_bytes = int(said[1]) if said else len(record.payload)
        digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
        if headers.get("warc-type") == "response" and digest:
            if digest != digest_of(record.payload):
                raise Damaged("the payload does not match its digest")
            record.confirmed = True
    return record, end + 4


def write_archives(pages: DataFrame, *, min_bytes: int = 0, date: str = "2000-01-01T00:00:00Z",
                   id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write one record per page; returns the archives' names, one row per write task."""
    folder = new_run_dir(pages.sparkSession, "archives")
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload")) \
        .withColumn("digest", F.sha1("payload"))
    # Only payloads that several pages share; stored, so that a very common one can be split in the join.
    shared = stored(rows.where(F.length("payload") >= min_bytes).groupBy("digest")
                    .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
                    .where("n > 1 AND first IS NOT NULL").drop("n"), "shared_payloads")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        system.create_dir(path, recursive=True)
        name, sink = f"{uuid.uuid4().hex}.warc.gz", None
        for batch in batches:
            for page_id, url, payload, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                sink = sink or system.open_output_stream(f"{path}/{name}", compression=None)
                sink.write(build_record(page_id, url, payload, refers_to, date))
        if sink:
            sink.close()
            yield pa.RecordBatch.from_pydict({"folder": [folder], "file": [name]})

    return stored(rows.join(shared, "digest", "left").select("page_id", "url", "payload", refers.alias("refers_to"))
                  .mapInArrow(write, "folder string, file string"), "archive_manifest")


def page_of(name: str | None) -> int | None:
    """The page id in a record id, if it has one."""
    inner = (name or "").strip("<>")
    return int(inner.removeprefix(PAGE)) if inner.startswith(PAGE) else None


def read_archives(manifest: DataFrame) -> DataFrame:
    """Every record of the archives, and a row with a ``problem`` for every gap of damaged bytes."""
    kind = manifest.sparkSession.createDataFrame([], RECORDS).schema

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, path = open_folder(row["folder"])
                with system.open_input_file(f"{path}/{row['file']}") as source:
                    held, size = [], 0
                    for offset, length, found in SalvageReader(source):
                        held.append({"file": row["file"], "offset": offset, "length": length} | _columns(found))
                        size += len(held[-1].get("payload") or b"")
                        if size >= CHUNK or len(held) >= 1000:
                            yield _table(held)
                            held, size = [], 0
                    yield _table(held)

    return manifest.select("folder", "file").repartition(max(1, manifest.count())).mapInArrow(read, kind)


def _columns(found: Record | Gap) -> dict:
    if isinstance(found, Gap):
        return {"problem": found.problem}
    headers = found.headers
    return {"page_id": page_of(headers.get("warc-record-id")), "url": headers.get("warc-target-uri"),
            "record_type": headers.get("warc-type"), "refers_to": page_of(headers.get("warc-refers-to")),
            "payload_bytes": found.payload_bytes, "payload": found.payload,
            "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:") or None}


SCHEMA = pa.schema([(name, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[kind])
                    for name, kind in (column.split() for column in RECORDS.split(", "))])


def _table(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, SCHEMA)
