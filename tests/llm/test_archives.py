"""Web archives: round trips, revisits and damaged records. All pages are made up for the tests."""

import hashlib

import pytest
import zstandard

from retailflow.llm.archives import page_of, parse_record, read_archives, read_frames, warc_record, write_archives


def stored(spark, tmp_path, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    folder = str(tmp_path / "warc")
    write_archives(pages, folder)
    found = read_archives(spark, folder)
    return found.withColumns({"page": page_of("record_id").cast("long"), "first": page_of("refers_to").cast("long")}).collect()


def test_pages_come_back_and_equal_ones_are_stored_once(spark, tmp_path):
    long, short = "<p>été\r\n\r\n</p>" * 100, "<p>short</p>"
    rows = [(1, "http://a.example/\r\nX: y", long, "x"), (5, None, long, "x"), (3, "c", long, "x"), (8, "d", short, None), (9, "e", short, None),
            (10, "f", None, None), (11, "g", "", None), (12, "h", "z" * 999, None), (13, "i", "z" * 999, None), (14, "j", "y" * 1000, None), (15, "k", "y" * 1000, None)]
    found = {r.page: r for r in stored(spark, tmp_path, rows)}
    assert len(found) == len(rows) and not any(r.error for r in found.values())
    first = {1: 5, 3: 5, 14: 15}
    for page, url, html, _ in rows:
        payload = (html or "").encode()
        row = found[page]
        assert (row.record_type, row.first) == (("revisit", first[page]) if page in first else ("response", None))
        assert row.payload_bytes == len(payload) and row.payload_digest == hashlib.sha1(payload).hexdigest()
        assert row.payload is None if page in first else bytes(row.payload) == payload
    assert found[1].url == "http://a.example/ X: y" and found[5].url is None


def test_rows_without_or_with_equal_ids(spark, tmp_path):
    page = "<p>text</p>" * 200
    found = stored(spark, tmp_path, [(None, "a", page, None), (None, "b", page, None), (7, "c", page, None), (7, "d", page, None), (2, "e", page, None)])
    assert sorted((r.page or 0, r.record_type, r.first or 0) for r in found) == [
        (0, "revisit", 7), (0, "revisit", 7), (2, "revisit", 7), (7, "response", 0), (7, "response", 0)]


def test_no_pages(spark, tmp_path):
    assert stored(spark, tmp_path, []) == []


def test_damaged_archives_are_reported(spark, tmp_path):
    good = warc_record(1, "u", b"payload", None, "2026-01-01T00:00:00Z")
    plain = zstandard.ZstdCompressor()
    wrong = [good.replace(b"payload\r\n", b"payl0ad\r\n"), good[:-5], good.replace(b"WARC/1.1", b"HTTP/1.1"), good.replace(b"WARC-Date", b"Date")]
    (tmp_path / "a.warc.zst").write_bytes(b"".join(map(plain.compress, [good, *wrong, good])) + plain.compress(good)[:-9])
    found = read_archives(spark, str(tmp_path)).collect()
    assert [r.error is None for r in found] == [True, False, False, False, False, True, False]
    assert found[0].payload == b"payload" and found[-1].error.endswith("cut off")
    with pytest.raises(ValueError):
        parse_record(b"")


@pytest.mark.parametrize("packed", [True, False])
def test_dictionaries_of_other_writers(packed):
    text = [f"WARC record number {i} with words that most records have".encode() for i in range(2000)]
    dictionary = zstandard.train_dictionary(4096, text)
    content = dictionary.as_bytes()
    content = zstandard.ZstdCompressor().compress(content) if packed else content
    packer = zstandard.ZstdCompressor(dict_data=dictionary)
    archive = b"\x5d\x2a\x4d\x18" + len(content).to_bytes(4, "little") + content + b"".join(map(packer.compress, text))
    assert list(read_frames(archive)) == text
