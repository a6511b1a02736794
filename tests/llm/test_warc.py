import base64
import hashlib

import pytest

from encore.llm import warc
from encore.session import run_folder


def test_archives_read_back(spark):
    # Pages invented for the test, with copies, a NULL and an empty payload.
    rows = [(i, f"http://a.example/{i}", f"<p>page {i % 40} é</p>" * 20) for i in range(100)]
    rows += [(100, None, None), (101, "http://b.example/\r\nX: y", "")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id bigint, url string, html string, digest string")
    folder = run_folder(spark, "warc-test")
    found = {r.page_id: r for r in warc.read_archives(warc.write_archives(pages, folder), folder).collect()}
    first = {}
    for i, _, html in rows:
        payload = (html or "").encode()
        origin = first.setdefault(payload, i)
        r = found.pop(i)
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if origin == i else ("revisit", origin))
        assert r.payload == (payload if origin == i else None)
    assert not found
    empty = run_folder(spark, "warc-test")
    assert warc.read_archives(warc.write_archives(pages.limit(0), empty), empty).count() == 0


def test_records_are_separate_frames_behind_a_dictionary():
    records = [warc.record(str(i), f"http://a.example/{i}", b"some text %d " % i * 50, None, "") for i in range(500)]
    archive = warc.pack(records)
    assert archive[:4] == b"\x5d\x2a\x4d\x18" and list(warc.unpack(archive)) == records
    assert list(warc.unpack(warc.pack(records[:1]))) == records[:1]


def test_damaged_payload_is_an_error(spark):
    folder = run_folder(spark, "warc-test")
    # Deliberately damaged for the test, after its digest was taken.
    damaged = warc.record("1", "http://a.example/1", b"some text " * 50, None, "").replace(b"text", b"test")
    files, path = warc._location(folder)
    with files.open_output_stream(f"{path}/a.warc.zst") as out:
        out.write(warc.pack([damaged]))
    with pytest.raises(Exception, match="is damaged"):
        warc.read_archives(spark.createDataFrame([("a.warc.zst",)], "name string"), folder).collect()
