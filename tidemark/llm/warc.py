"""Web archives packed in ZIP files: writing pages, and reading records by range.

An archive is a ZIP file with two stored (not compressed) members:
``archive/data.warc.gz``, where every WARC record is a gzip member of its own, and
``indexes/index.cdx``, which lists offset, length and record id of each. A reader needs the
ZIP directory, the index and the ranges it wants, and extracts nothing. Files are
opened with ``pyarrow.fs``, so a folder can lie on a shared mount or in an object store.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import io
import math
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import written

DATA_MEMBER = "archive/data.warc.gz"
INDEX_MEMBER = "indexes/index.cdx"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Records are read in ranges of about this size, and a task gets ranges of about the second size.
_RANGE_BYTES = 4 << 20
_TASK_BYTES = 32 << 20
RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, payload_bytes long, "
    "payload_digest string, refers_to string, payload binary"
)


class ZipFormatError(ValueError):
    """The file is not a ZIP archive that can be read by range."""


# ---- writing


def warc_record(record_id: str, uri: str, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One WARC/1.1 record; with ``refers_to`` a revisit, which has HTTP headers but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if refers_to else payload)
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if refers_to else 'response'}",
        f"WARC-Record-ID: <{record_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {re.sub(r'[\x00-\x20\x7f]', lambda m: f'%{ord(m[0]):02X}', uri)}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to:
        head += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _write_archive(path: str, rows: Iterator[tuple], date: str) -> int:
    """Writes one archive row by row; returns its number of records."""
    store, inner = fs.FileSystem.from_uri(path)
    index, at = [], 0
    with store.open_output_stream(inner) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as packed:
        with packed.open(DATA_MEMBER, "w", force_zip64=True) as member:
            for record_id, uri, payload, sha1, refers_to in rows:
                digest = base64.b32encode(bytes.fromhex(sha1)).decode()
                part = gzip.compress(warc_record(record_id, uri, payload, digest, refers_to, date), 1, mtime=0)
                member.write(part)
                index.append(f"{at} {len(part)} {record_id}\n")
                at += len(part)
        packed.writestr(INDEX_MEMBER, "".join(index))
    return len(index)


def write_archives(records: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Packs every row of ``records`` into archives under ``folder``, one per partition.

    Needs ``record_id`` (string), ``rank`` (orders copies), ``uri`` and ``payload`` (binary); null
    texts count as empty. Among equal payloads of at least ``least_bytes`` the one of least
    rank is a response and the others are revisits of it; null ranks come last. Returns ``path`` and ``n_records``.
    Every attempt of a task writes a file of its own, and only the paths returned belong to
    the result, so write this table before reading archives: a repeated task then does no harm.
    """
    store, inner = fs.FileSystem.from_uri(folder)
    store.create_dir(inner, recursive=True)
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    rows = records.select(
        "record_id", "rank", F.coalesce("uri", F.lit("")).alias("uri"), F.coalesce("payload", F.lit(b"")).alias("payload")
    ).withColumn("sha1", F.sha1("payload"))
    long_enough = rows.where(F.octet_length("payload") >= least_bytes).select("record_id", "rank", "sha1")
    first = F.min(F.struct(F.col("rank").isNull(), F.col("rank"), F.col("record_id")))
    firsts = long_enough.groupBy("sha1").agg(first.alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = (
        long_enough.join(firsts, "sha1").where(F.col("record_id") != F.col("first.record_id"))
        .select("record_id", "sha1", F.col("first.record_id").alias("refers_to")).distinct()
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        first_batch = next(batches, None)
        if first_batch is None:
            return

        def each() -> Iterator[tuple]:
            yield from zip(*(c.to_pylist() for c in first_batch.columns))
            for batch in batches:
                yield from zip(*(c.to_pylist() for c in batch.columns))

        path = f"{folder}/{uuid.uuid4().hex}.wacz"
        n = _write_archive(path, each(), date)
        yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [n]})

    return (
        rows.join(revisits, ["record_id", "sha1"], "left")
        .select("record_id", "uri", "payload", "sha1", "refers_to")
        .mapInArrow(run, "path string, n_records long")
    )


# ---- reading


def zip_members(file: io.IOBase) -> dict[str, tuple[int, int, int]]:
    """Name -> (data offset, stored size, method) of every member, from the central directory.

    Understands ZIP64 records and archives with a comment or other data in front.
    """
    size = file.seek(0, 2)
    tail_at = max(0, size - 65_557)
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rfind(b"PK\x05\x06", 0, len(tail) - 18)
    while end >= 0 and end + 22 + struct.unpack_from("<H", tail, end + 20)[0] != len(tail):
        end = tail.rfind(b"PK\x05\x06", 0, end)
    if end < 0:
        raise ZipFormatError("no end of central directory")
    length, start = struct.unpack_from("<II", tail, end + 12)
    directory_end = tail_at + end
    locator = directory_end - 20
    if locator >= 0:
        file.seek(locator)
        found = file.read(20)
        if found[:4] == b"PK\x06\x07":
            at = struct.unpack_from("<Q", found, 8)[0]
            # With other data in front, the record lies further on than its locator says, right before it.
            for directory_end in (at, max(locator - 56, 0)):
                file.seek(directory_end)
                record = file.read(56)
                if record[:4] == b"PK\x06\x06":
                    break
            else:
                raise ZipFormatError("no ZIP64 end of central directory where its locator points")
            length, start = struct.unpack_from("<QQ", record, 40)
    shift = directory_end - length - start
    file.seek(start + shift)
    directory = file.read(length)
    members, at = {}, 0
    while at < len(directory):
        if directory[at : at + 4] != b"PK\x01\x02":
            raise ZipFormatError("damaged central directory")
        method = struct.unpack_from("<H", directory, at + 10)[0]
        packed, plain, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        header = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46 : at + 46 + n_name].decode("utf-8", "replace")
        extra = directory[at + 46 + n_name : at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values stand here in this order, each only if its 32-bit field is full
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                plain = next(wide) if plain == 0xFFFFFFFF else plain
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + n :]
        file.seek(header + shift)
        local = file.read(30)
        if local[:4] != b"PK\x03\x04":
            raise ZipFormatError(f"no local header for {name}")
        members[name] = (header + shift + 30 + sum(struct.unpack_from("<HH", local, 26)), packed, method)
        at += 46 + n_name + n_extra + n_comment
    return members


def parse_record(data: bytes) -> tuple:
    """Fields of RECORD_SCHEMA from one WARC record of HTTP content."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode().split("\r\n")[1:])}
    block = rest[: int(fields["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    bare = lambda name: fields[name].strip("<>") if name in fields else None
    if fields["warc-type"] == "revisit":
        size = int(re.search(rb"(?im)^content-length:\s*(\d+)", http)[1])
        return bare("warc-record-id"), "revisit", fields["warc-target-uri"], size, fields["warc-payload-digest"].partition(":")[2], bare("warc-refers-to"), None
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return bare("warc-record-id"), fields["warc-type"], fields["warc-target-uri"], len(payload), digest, None, payload


_RANGE = pa.schema([("path", pa.string()), *((name, pa.int64()) for name in ("start", "length", "index_start", "index_length"))])


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Consecutive records of each archive in ranges, each with the part of the index that lists them."""
    for batch in batches:
        for path in batch.column(0).to_pylist():
            store, inner = fs.FileSystem.from_uri(path)
            with store.open_input_file(inner) as file:
                members = zip_members(file)
                if members[DATA_MEMBER][2] or members[INDEX_MEMBER][2]:
                    raise ZipFormatError(f"members of {path} are compressed, so they can't be read by range")
                data_at, index_at = members[DATA_MEMBER][0], members[INDEX_MEMBER][0]
                file.seek(index_at)
                lines = io.BytesIO(file.read(members[INDEX_MEMBER][1]))
            ranges: list[list[int]] = []
            for line in lines:
                at, length, _ = line.split(b" ", 2)
                if not ranges or ranges[-1][1] >= _RANGE_BYTES:
                    ranges.append([data_at + int(at), 0, index_at, 0])
                ranges[-1][1] += int(length)
                ranges[-1][3] += len(line)
                index_at += len(line)
            columns = [pa.array([path] * len(ranges), pa.string()), *(pa.array([r[i] for r in ranges], pa.int64()) for i in range(4))]
            yield pa.RecordBatch.from_arrays(columns, schema=_RANGE)


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [(n, pa.string()) for n in ("record_id", "record_type", "target_uri")]
        + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.string()), ("payload", pa.binary())]
    )
    as_batch = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
    for batch in batches:
        for path, start, length, index_start, index_length in zip(*(c.to_pylist() for c in batch.columns)):
            store, inner = fs.FileSystem.from_uri(path)
            with store.open_input_file(inner) as file:
                file.seek(index_start)
                index = io.BytesIO(file.read(index_length))
                file.seek(start)
                data = memoryview(file.read(length))
            rows, held, at = [], 0, 0
            for line in index:
                size = int(line.split(b" ", 2)[1])
                rows.append(parse_record(zlib.decompress(data[at : at + size], 31)))
                at += size
                held += rows[-1][3]
                if held >= _RANGE_BYTES:
                    yield as_batch(rows)
                    rows, held = [], 0
            if rows:
                yield as_batch(rows)


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the archives named by column ``path``, as RECORD_SCHEMA.

    Digests and sizes of responses are those of the payload read; a revisit has those of
    its own headers and a null payload. No archives, or empty ones, give no rows. The
    directories and indexes are read at once, and the number of tasks that read the
    records follows from the bytes they list.
    """
    ranges = archives.select("path").mapInArrow(_ranges, "path string, start long, length long, index_start long, index_length long")
    ranges = written(ranges, "archive-ranges")
    found = ranges.agg(F.count("*").alias("n"), F.coalesce(F.sum("length"), F.lit(0)).alias("size")).first()
    at_once = min(found["n"], ranges.sparkSession.sparkContext.defaultParallelism)
    return ranges.repartition(max(math.ceil(found["size"] / _TASK_BYTES), at_once, 1)).mapInArrow(_records, RECORD_SCHEMA)
