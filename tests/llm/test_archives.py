"""Web archives: written, read back and compared with the pages.  All pages are made up for the tests."""

import base64
import hashlib
import io
from pathlib import Path

import pytest
import zstandard

from shelfcast.llm import archives

SCHEMA = "page_id bigint, url string, html string, digest string, first bigint"


def pages(spark, rows):
    """Pages with further columns whose names the operator also uses inside."""
    return spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)


def expected(rows, min_bytes=0):
    out = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        same = [p for p, _, h in rows if (h or "") == (html or "") and p is not None]
        first = max(same, default=None)
        revisit = page_id is not None and len(payload) >= min_bytes and page_id != first
        out.append((page_id, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                    "revisit" if revisit else "response", first if revisit else None))
    return sorted(out, key=str)


ODD = [(0, "http://a.example/", "<p>one</p>"), (5, None, "<p>one</p>"), (-3, "http://a.example/\r\nX: y", "<p>one</p>"),
       (7, "u", None), (8, "u", ""), (9, "é ü", "é" * 10), (2**63 - 1, "u", "x\r\n\r\nWARC/1.1\r\n\r\n"), (None, "u", "<p>one</p>"),
       (None, "u", "alone"), (11, "u", "long " * 400_000), (12, "u", "twice"), (12, "u", "twice"), (12, "u", "other")]


@pytest.mark.parametrize("min_bytes, max_broadcast", [(0, 1000), (6, 1000), (0, 0)])
def test_archives_give_every_page_back(spark, scratch, min_bytes, max_broadcast):
    archives.write_archives(pages(spark, ODD), scratch, min_bytes, max_broadcast=max_broadcast)
    back = archives.read_archives(spark, scratch).collect()
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in back]
    assert sorted(got, key=str) == expected(ODD, min_bytes)
    for r in back:
        assert r.record_type == "revisit" or hashlib.sha1(r.payload).digest() == base64.b32decode(r.payload_digest)
    assert {r.url for r in back if r.page_id == -3} == {"http://a.example/%0D%0AX:%20y"}
    assert {r.url for r in back if r.page_id == 5} == {None}


def test_empty_table_gives_no_files(spark, scratch):
    archives.write_archives(pages(spark, []), scratch)
    assert archives.read_archives(spark, scratch).count() == 0
    assert not list(Path(scratch).rglob("*.warc.zst"))


def test_records_share_a_dictionary_and_stand_in_frames_of_their_own(spark, scratch):
    rows = [(n, f"http://a.example/{n}", f"<html><head><title>Page {n}</title></head><body>{'<p>words</p>' * 20}{n * n}</body>")
            for n in range(3000)]
    archives.write_archives(pages(spark, rows).coalesce(1), scratch)
    file, = Path(scratch).rglob("*.warc.zst")
    raw = file.read_bytes()
    assert int.from_bytes(raw[:4], "little") == 0x184D2A5D
    end = 8 + int.from_bytes(raw[4:8], "little")
    dictionary = zstandard.ZstdCompressionDict(raw[8:end])
    one = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj()
    first = one.decompress(raw[end:])
    assert first.startswith(b"WARC/1.1\r\n") and first.endswith(b"\r\n\r\n") and first.count(b"WARC/1.1") == 1
    plain = sum(len(zstandard.compress(archives.record(*row[:2], row[2].encode(), None, "2020-01-01T00:00:00Z"))) for row in rows)
    assert len(raw) < plain / 2
    assert len(list(archives.read_records(io.BytesIO(raw)))) == 3000


def test_files_are_closed_at_their_size(spark, scratch, monkeypatch):
    monkeypatch.setattr(archives, "ARCHIVE_BYTES", 3000)
    monkeypatch.setattr(archives, "SAMPLE_BYTES", 2000)
    rows = [(n, "u", hashlib.sha256(str(n).encode()).hexdigest() * 3, None) for n in range(100)]
    done = list(archives._archived(iter([(p, u, h.encode(), r) for p, u, h, r in rows]), scratch, "2020-01-01T00:00:00Z"))
    assert len(done) > 3 and sum(n for _, n, _ in done) == 100
    read = [archives.page_of(h["warc-record-id"]) for name, _, _ in done
            for h, _ in archives.read_records(io.BytesIO((Path(scratch) / name).read_bytes()))]
    assert read == list(range(100))


def test_damaged_payload_is_noticed(spark):
    raw = archives.record(1, "u", b"made-up payload", None, "2020-01-01T00:00:00Z").replace(b"made-up", b"mad3-up")
    (headers, block), = archives.read_records(io.BytesIO(zstandard.compress(raw)))
    with pytest.raises(ValueError, match="digest"):
        archives._page(headers, block)
