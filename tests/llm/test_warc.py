import base64
import hashlib
import io
import struct
import zipfile

import pytest

from tidemark.llm import jobs, warc


def records(spark, pages):
    rows = [(f"urn:page:{i}", i, url, None if html is None else bytearray(html.encode())) for i, url, html in pages]
    return spark.createDataFrame(rows, "record_id string, rank long, uri string, payload binary")


def test_round_trip_with_revisits(spark, tmp_path):
    bodies = ["<p>é</p>", "", None, "<p>é</p>", "x\r\n\r\ny", "<p>é</p>", "long " * 50_000, "\r\n\r\n"]
    pages = [(9 - i, f"http://example.com/ä {i}\n", b) for i, b in enumerate(bodies)] + [(70, None, "only")]
    archives = warc.write_archives(records(spark, pages).repartition(3), str(tmp_path)).cache()
    got = {r.record_id: r for r in warc.read_archives(archives).collect()}
    assert len(got) == len(pages) == sum(r.n_records for r in archives.collect())
    for i, _, html in pages:
        body = (html or "").encode()
        first = min(j for j, _, other in pages if (other or "") == (html or ""))
        row = got[f"urn:page:{i}"]
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert (row.payload_bytes, row.payload_digest) == (len(body), digest)
        if first == i:
            assert (row.record_type, row.refers_to, bytes(row.payload)) == ("response", None, body)
        else:
            assert (row.record_type, row.refers_to, row.payload) == ("revisit", f"urn:page:{first}", None)


def test_short_payloads_are_no_revisits(spark, tmp_path):
    pages = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcdef"), (4, "u", "abcdef"), (4, "u", "abcdef")]
    archives = warc.write_archives(records(spark, pages), str(tmp_path), least_bytes=5).cache()
    kinds = sorted((r.record_id, r.record_type) for r in warc.read_archives(archives).collect())
    assert [k for _, k in kinds] == ["response", "response", "response", "revisit", "revisit"]
    empty = warc.write_archives(records(spark, []), str(tmp_path)).cache()
    assert warc.read_archives(empty).count() == 0


def test_zip_directory_with_comment_prefix_and_zip64():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("a.txt", b"hello")
        z.writestr("dir/b.bin", b"\x00" * 100, compress_type=zipfile.ZIP_DEFLATED)
        z.comment = b"PK\x05\x06 in a comment"
    for prefix in (b"", b"front matter"):
        data = prefix + out.getvalue()
        members = warc.zip_members(io.BytesIO(data))
        at, size, method = members["a.txt"]
        assert data[at : at + size] == b"hello" and method == 0 and members["dir/b.bin"][2] == 8
    # A small archive made up in the ZIP64 layout: sizes, offsets and counts stand in 64-bit fields.
    local = struct.pack("<4sHHHHHIIIHH", b"PK\x03\x04", 45, 0, 0, 0, 0, 0, 0xFFFFFFFF, 0xFFFFFFFF, 1, 0) + b"m"
    extra = struct.pack("<HHQQQ", 1, 24, 5, 5, 0)
    central = struct.pack("<4sHHHHHHIIIHHHHHII", b"PK\x01\x02", 45, 45, 0, 0, 0, 0, 0, 0xFFFFFFFF, 0xFFFFFFFF, 1, len(extra), 0, 0, 0, 0, 0xFFFFFFFF) + b"m" + extra
    start = len(local) + 5
    end64 = struct.pack("<4sQHHIIQQQQ", b"PK\x06\x06", 44, 45, 45, 0, 0, 1, 1, len(central), start)
    locator = struct.pack("<4sIQI", b"PK\x06\x07", 0, start + len(central), 1)
    end = struct.pack("<4sHHHHIIH", b"PK\x05\x06", 0, 0, 0xFFFF, 0xFFFF, 0xFFFFFFFF, 0xFFFFFFFF, 0)
    assert warc.zip_members(io.BytesIO(local + b"hello" + central + end64 + locator + end)) == {"m": (len(local), 5, 0)}
    data = b"front matter" + local + b"hello" + central + end64 + locator + end
    assert warc.zip_members(io.BytesIO(data)) == {"m": (12 + len(local), 5, 0)}
    with pytest.raises(warc.ZipFormatError):
        warc.zip_members(io.BytesIO(b"no archive"))


def test_records_are_read_by_many_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "_RANGE_BYTES", 2000)
    monkeypatch.setattr(warc, "_TASK_BYTES", 10_000)
    pages = [(i, "u", f"{i} " + hashlib.sha256(str(i).encode()).hexdigest() * (i % 5)) for i in range(600)]
    archives = warc.write_archives(records(spark, pages).coalesce(1), str(tmp_path)).cache()
    got = warc.read_archives(archives)
    assert got.rdd.getNumPartitions() > 8
    assert sorted((int(r.record_id.rpartition(":")[2]), bytes(r.payload).decode()) for r in got.collect()) == [(i, html) for i, _, html in pages]


def test_pages_with_odd_ids(spark, tmp_path):
    rows = [(5, "u", "a"), (-5, "u", "a"), (None, "u", "a"), (None, None, "b"), (None, "u", "b"), (7, "u", None), (None, "u", "c"), (8, "u", "c")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    got = [(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in jobs.archived_pages(spark, str(tmp_path)).collect()]
    wanted = [
        (5, 1, "revisit", -5), (-5, 1, "response", None), (None, 1, "revisit", -5), (None, 1, "response", None),
        (None, 1, "response", None), (7, 0, "response", None), (None, 1, "revisit", 8), (8, 1, "response", None),
    ]
    assert sorted(got, key=str) == sorted(wanted, key=str)
