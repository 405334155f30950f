"""Archives give back the records they were made of. All pages are made up for the tests."""

from __future__ import annotations

import hashlib
import io

import pytest

from schemadrift.llm import warc

DATE = "2027-01-08T00:00:00Z"
LONG, OTHER = "é" * 500, "x" * 1000
PAGES = [
    (1, "http://a.example/", LONG), (2, "http://b.example/\r\nWARC-Type: fake", LONG), (3, None, LONG), (4, "http://c.example/", "x" * 999), (5, "", "x" * 999),
    (6, "http://d.example/", None), (7, "http://e.example/", ""), (8, "http://f.example/", OTHER), (9, "u", "a\r\n\r\nWARC/1.1\r\nWARC-Type: fake\r\n\r\n"),
]


@pytest.fixture
def archive(spark, tmp_path):
    def write(pages, name="archive"):
        table = spark.createDataFrame([(*p, "clashing") for p in pages], "page_id long, url string, html string, sha256 string")
        warc.write_archive(table.repartition(3), str(tmp_path / name), DATE)
        return warc.read_archive(spark, str(tmp_path / name))

    return write


def parsed(data):
    """Records of a WARC file, read by the lengths in their headers."""
    file, found = io.BytesIO(data), []
    while line := file.readline():
        assert line == b"WARC/1.1\r\n"
        header = {}
        while (line := file.readline()) != b"\r\n":
            name, value = line.decode().rstrip("\r\n").split(": ", 1)
            assert name not in header
            header[name] = value
        found.append((header, file.read(int(header["Content-Length"]))))
        assert file.read(4) == b"\r\n\r\n"
    return found


def expected(pages):
    rows = set()
    for page, _, html in pages:
        payload = (html or "").encode()
        first = max(p for p, _, h in pages if (h or "") == (html or ""))
        other = first if len(payload) >= 1000 and first != page else None
        rows.add((page, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if other else "response", other))
    return rows


def test_index_of_all_records(archive):
    assert {tuple(r) for r in warc.record_index(archive(PAGES)).collect()} == expected(PAGES)


def test_records_form_a_warc_file(archive):
    stored = archive(PAGES)
    records = parsed(b"".join(bytes(r.record) for r in warc.warc_records(stored).collect()))
    html = {f"<urn:page:{page}>": (text or "").encode() for page, _, text in PAGES}
    assert len(records) == len(PAGES)
    for header, block in records:
        payload = html[header["WARC-Record-ID"]]
        assert block == (b"" if header["WARC-Type"] == "revisit" else payload)
        assert header["WARC-Payload-Digest"] == "sha1:" + hashlib.sha1(payload).hexdigest()
    assert {bytes(r.payload) for r in stored.collect()} == set(html.values())


def test_each_payload_is_stored_once_and_dealt_out(spark, archive, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "SHARD", 7)
    pages = [(i, f"http://a.example/{i}", LONG if i % 3 else str(i)) for i in range(100)]
    found = archive(pages)
    assert {tuple(r) for r in warc.record_index(found).collect()} == expected(pages)
    stored = spark.read.parquet(str(tmp_path / "archive" / "payloads"))
    assert stored.count() == len({html for _, _, html in pages}) and stored.agg({"shards": "max"}).first()[0] == 10


def test_pages_without_or_with_equal_ids(archive):
    found = archive([(None, "a", LONG), (3, "b", LONG), (3, "b", LONG), (None, "c", OTHER), (None, "d", OTHER)])
    assert sorted((r.page_id or 0, r.record_type, r.refers_to) for r in warc.record_index(found).collect()) == [
        (0, "response", None), (0, "response", None), (0, "revisit", 3), (3, "response", None), (3, "response", None),
    ]
    assert archive([], "empty").count() == 0


def test_damaged_payloads_are_found(spark, archive, tmp_path):
    archive(PAGES)
    stored = spark.read.parquet(str(tmp_path / "archive" / "payloads"))
    stored.selectExpr("sha256", "concat(payload, X'00') as payload", "shards").write.parquet(str(tmp_path / "damaged" / "payloads"))
    spark.read.parquet(str(tmp_path / "archive" / "records")).write.parquet(str(tmp_path / "damaged" / "records"))
    with pytest.raises(Exception, match="damaged payload"):
        warc.record_index(warc.read_archive(spark, str(tmp_path / "damaged"))).collect()
