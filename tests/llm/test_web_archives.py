"""Round trips of pages through web archives, and archives damaged on purpose. All pages are made up."""

from __future__ import annotations

from base64 import b32encode
from hashlib import sha1
from io import BytesIO

import pytest
import zstandard

from almanac.llm import web_archives
from almanac.llm.warc import ArchiveWriter, parsed, read_records
from almanac.session import new_run_dir

PAGES = "page_id long, url string, html string, payload string, first long"


def round_trip(spark, rows, **options):
    pages = spark.createDataFrame([(*row, "other", 9) for row in rows], PAGES)
    paths = web_archives.write_archives(pages, new_run_dir(spark, "archive-test"), **options)
    return web_archives.read_archives(paths).collect()


def archive(dictionary=None, pages=(b"one", b"two")):
    file = BytesIO()
    writer = ArchiveWriter(file, dictionary)
    for i, page in enumerate(pages):
        writer.page(f"urn:page:{i}", "http://example.org/", page)
    return file.getvalue()


def test_pages_come_back_whole(spark, monkeypatch):
    monkeypatch.setattr(web_archives, "ARCHIVE_BYTES", 5_000)  # so that tasks write several archives
    rows = [(i, f"http://example.org/ü?{i}\r\nX: 1", f"<p>page {i % 40} é\r\n\r\n</p>" * (i % 7)) for i in range(900)]
    rows += [(2000, None, None), (2001, "", ""), (2002, "u", "x" * 3_000_000)]
    read = round_trip(spark, rows)
    assert len({r.path for r in read}) > 8 and {r.problem for r in read} == {None}
    html = {i: (text or "").encode() for i, _, text in rows}
    first = {text: i for i, text in sorted(html.items(), reverse=True)}
    assert {r.record_id: (r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, r.payload and bytes(r.payload)) for r in read} == {
        f"urn:page:{i}": (
            "response" if first[text] == i else "revisit",
            None if first[text] == i else f"urn:page:{first[text]}",
            len(text),
            b32encode(sha1(text).digest()).decode(),
            text if first[text] == i and text else (b"" if first[text] == i else None),
        )
        for i, text in html.items()
    }


def test_short_copies_repeated_rows_and_missing_ids(spark):
    rows = [(1, "a", "same"), (2, "b", "same"), (3, "c", "longer one"), (3, "c", "longer one"), (None, "d", "longer one"), (4, "e", "longer one")]
    read = round_trip(spark, rows, least_revisit_bytes=5)
    found = sorted((r.record_id, r.record_type, r.refers_to or "") for r in read)
    assert found == [
        ("urn:page:", "revisit", "urn:page:3"), ("urn:page:1", "response", ""), ("urn:page:2", "response", ""),
        ("urn:page:3", "response", ""), ("urn:page:3", "response", ""), ("urn:page:4", "revisit", "urn:page:3"),
    ]
    assert round_trip(spark, []) == []


@pytest.mark.parametrize("packed", [False, True])
def test_the_dictionary_is_read_from_the_first_frame(packed):
    dictionary = zstandard.train_dictionary(2_000, [f"<html><p>page number {i} of many</p></html>".encode() * 3 for i in range(300)]).as_bytes()
    content = archive(dictionary)
    if packed:  # the dictionary may itself be compressed
        inner = zstandard.compress(dictionary)
        content = content[:4] + len(inner).to_bytes(4, "little") + inner + content[8 + len(dictionary) :]
    assert [r.payload for r in read_records(BytesIO(content))] == [b"one", b"two"]
    assert [r.problem for r in read_records(BytesIO(content[:20]))] == ["the dictionary is cut off"]


def test_damaged_archives_say_what_is_wrong():
    whole = archive()
    assert [r.problem for r in read_records(BytesIO(whole[:-9]))] == [None, "the last frame is cut off"]
    assert [r.problem is None for r in read_records(BytesIO(whole + b"no frame at all"))] == [True, True, False]
    assert list(read_records(BytesIO(b""))) == []
    record = zstandard.decompress(archive(pages=[b"payload"]))
    assert parsed(record).payload == b"payload"
    for wrong, problem in {
        record.replace(b"WARC/1.1", b"WARC/9"): "not a WARC record",
        record.replace(b"WARC-Date", b"Date"): "missing: warc-date",
        record + b"more": "the length is wrong",
        record.replace(b"payload\r\n", b"changed\r\n"): "the block's digest is wrong",
        record.replace(b"WARC-Block-Digest: sha1:", b"WARC-Block-Digest: other:").replace(b"payload\r\n", b"changed\r\n"): "the payload's digest is wrong",
    }.items():
        assert parsed(wrong).problem == problem
