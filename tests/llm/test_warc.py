from __future__ import annotations

import base64
import gzip
import hashlib
import io

import pytest

from tidemart.llm.warc import page_record, read_archives, read_records, write_archives


def made_up(spark):
    rows = [(1, "http://a.example/é x", "same"), (2, None, "same"), (3, "u", ""), (4, "u", None), (5, "u", "WARC/1.1\r\n\r\nété" * 90000)]
    rows += [(9, "u", "same"), (9, "u", "same"), (None, "u", "same"), (None, None, "alone"), (7, "u", "own")]
    rows += [((1 << 60) + k, "u", "large ids") for k in (1, 3)]
    return spark.createDataFrame([(*r, "x", 5) for r in rows], "page_id long, url string, html string, digest string, holder int")


def expected(rows, least):
    out = []
    for r in rows:
        payload = (r.html or "").encode()
        holder = max(x.page_id for x in rows if (x.html or "") == (r.html or "") and x.page_id is not None) if r.page_id else None
        revisit = r.page_id is not None and r.page_id < holder and len(payload) >= least
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        out.append((r.page_id, None if revisit else payload, len(payload), digest, "revisit" if revisit else "response", holder if revisit else None))
    return sorted(out, key=repr)


@pytest.mark.parametrize("least", [0, 1])
def test_archives_return_every_page(spark, scratch, least):
    pages = made_up(spark)
    write_archives(pages, f"{scratch}/web", least)
    read = read_archives(spark, f"{scratch}/web").drop("url").collect()
    got = [(r[0], None if r[1] is None else bytes(r[1]), *r[2:]) for r in read]
    assert sorted(got, key=repr) == expected(pages.collect(), least)


def test_no_pages(spark, scratch):
    write_archives(made_up(spark).limit(0), f"{scratch}/web")
    assert read_archives(spark, f"{scratch}/web").count() == 0


def test_reader_finds_damage():
    whole = page_record(1, "u", b"some text", None)
    assert [r.payload for r in read_records(io.BytesIO(whole * 3))] == [b"some text"] * 3
    changed = gzip.compress(gzip.decompress(whole).replace(b"some text", b"some-text"))
    for damaged in (whole[:-9], changed, gzip.compress(gzip.decompress(whole)[:-4])):
        with pytest.raises(ValueError):
            list(read_records(io.BytesIO(damaged)))


def test_reader_takes_records_of_other_writers():
    # A made-up archive: no digest, no HTTP length, and a record that isn't a response.
    http = b"HTTP/1.1 200 OK\r\nX: \xe9\r\n\r\nsome text"
    archive = b""
    for kind, content, block in (("warcinfo", "application/warc-fields", b"software: x\r\n"), ("response", "application/http; msgtype=response", http)):
        head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nContent-Type: {content}\r\nContent-Length: {len(block)}\r\n\r\n".encode()
        archive += gzip.compress(head + block + b"\r\n\r\n")
    info, page = read_records(io.BytesIO(archive))
    assert info.payload == b"software: x\r\n" and page.payload == b"some text"
    assert page.http["content-length"] == "9" and page.headers["warc-payload-digest"].startswith("sha1:")
