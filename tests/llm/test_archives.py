"""Archives written and read back."""

from __future__ import annotations

import gzip
import re
import zipfile

import pytest

from cohortlens.llm import archives


def test_round_trip_with_copies(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "PACKAGE_BYTES", 5000)
    html = ["<p>é</p>", None, "", "<p>é</p>", "x" * 9000, "<p>é</p>", "\r\n\r\nbody\r\n"]
    rows = [(i, f"http://site.example/{i}" if i else None, h, "other") for i, h in enumerate(html)]
    packages = archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, sha1 string"), str(tmp_path))
    assert packages.count() > 1
    got = {r.page_id: r for r in archives.read_archives(packages).collect()}
    assert sorted(got) == list(range(len(html)))
    for i, h in enumerate(html):
        payload = (h or "").encode()
        first = next(k for k, other in enumerate(html) if (other or "") == (h or ""))
        assert got[i].payload_bytes == len(payload)
        assert got[i].payload_digest == archives.payload_digest(payload)
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if first == i else ("revisit", first))
        assert got[first].payload == payload
    dates = set()
    for package in tmp_path.glob("*.wacz"):
        with zipfile.ZipFile(package) as z:
            text = gzip.decompress(z.read(archives.DATA))
            dates |= set(re.findall(rb"\r\nWARC-Date: (\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ)\r\n", text))
            assert text.count(b"\r\nWARC-Date: ") == text.count(b"WARC/1.1\r\n") > 0
    assert len(dates) == 1


def test_small_payloads_and_empty_tables(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcdef"), (4, "u", "abcdef")], "page_id long, url string, html string")
    read = archives.read_archives(archives.write_archives(pages, str(tmp_path), min_bytes=3)).collect()
    assert {r.page_id: r.record_type for r in read} == {1: "response", 2: "response", 3: "response", 4: "revisit"}
    assert archives.read_archives(archives.write_archives(pages.limit(0), str(tmp_path))).count() == 0


@pytest.mark.parametrize("limit", [None, 10])
def test_directories_with_64_bit_fields(tmp_path, monkeypatch, limit):
    if limit:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    path = tmp_path / "x.zip"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("first", b"a" * 50)
        z.writestr("second", b"b" * 70)
        z.writestr("packed", b"c" * 90, zipfile.ZIP_DEFLATED)
        z.comment = b"a comment"
    data = path.read_bytes()
    with path.open("rb") as file:
        found = archives.zip_members(file, len(data))
    assert {k: data[m.offset : m.offset + m.size] for k, m in found.items()} == {"first": b"a" * 50, "second": b"b" * 70}
    (tmp_path / "no.zip").write_bytes(b"nothing")
    with (tmp_path / "no.zip").open("rb") as file, pytest.raises(ValueError, match="not a ZIP"):
        archives.zip_members(file, 7)
