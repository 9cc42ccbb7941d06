"""Archives against the pages they were written from."""

import base64
import hashlib
import struct

import pytest
import zstandard

from cardrisk.llm.web_archives import (
    DICTIONARY_FRAME,
    archived_pages,
    build_archive,
    build_record,
    parse_archive,
    read_archives,
    restored_pages,
    write_archives,
)


def expected_records(pages, least):
    first = {}
    for page_id, _, html in pages:
        if page_id is not None:
            first[html or ""] = min(page_id, first.get(html or "", page_id))
    rows = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        origin = first.get(html or "") if len(payload) >= least else None
        refers_to = None if origin == page_id else origin
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        rows.append((page_id, len(payload), digest, "response" if refers_to is None else "revisit", refers_to))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_pages(spark, sf0001, odd, table):
    folder = {"sf0.001": sf0001, "odd": odd}[table]
    pages = [tuple(r) for r in spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html").collect()]
    found = archived_pages(spark, folder).drop("url").collect()
    assert sorted(map(tuple, found), key=repr) == expected_records(pages, 0)


def test_round_trip_in_small_archives(spark, tmp_path):
    folder = str(tmp_path / "archives")
    # Made-up pages, some with odd text, repeats, nulls and line breaks in the address.
    pages = [(n, f"http://a.example/{n}", f"<html><p>Seite über {n % 50}\r\n\r\nWARC/1.1 \U0001f600</p></html>" * 9) for n in range(400)]
    pages += [(500, None, None), (501, "http://b.example/x y\n", ""), (None, "c", "<p>"), (-3, "d", "<p>"), (-3, "d", "<p>"), (7, "e", "\x00" * 30)]
    table = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, digest int").repartition(3)
    write_archives(table, folder, least_revisit_bytes=1, archive_bytes=20_000)
    files = [r.content for r in spark.read.format("binaryFile").load(folder).collect()]
    assert len(files) > 5 and any(struct.unpack_from("<I", f)[0] == DICTIONARY_FRAME for f in files)
    records = read_archives(spark, folder)
    found = records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert sorted(map(tuple, found), key=repr) == expected_records(pages, 1)
    restored = sorted(((r.page_id, r.url, r.html) for r in restored_pages(records).collect()), key=repr)
    assert restored == sorted(((i, u and u.replace(" ", "%20").replace("\n", "%0A"), h or "") for i, u, h in pages), key=repr)
    write_archives(table.limit(0), folder)
    assert read_archives(spark, folder).count() == 0


def test_each_record_is_a_frame_of_its_own():
    records = [build_record(n, "u", f"<p>page {n} with some shared words</p>".encode() * 20, None, "2024-01-01T00:00:00Z") for n in range(500)]
    archive = build_archive(records)
    kind, size = struct.unpack_from("<II", archive)
    assert kind == DICTIONARY_FRAME
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(archive[8 : 8 + size]))
    rest, found = archive[8 + size :], []
    for _ in records:
        frame = reader.decompressobj()
        found.append(frame.decompress(rest))
        rest = frame.unused_data
    assert found == records and rest == struct.pack("<II", 0x184D2A50, 1)
    assert len(archive) - size < sum(len(zstandard.compress(r)) for r in records)


def test_damaged_payloads_are_noticed():
    record = build_record(1, "u", b"<p>text</p>", None, "2024-01-01T00:00:00Z").replace(b"text", b"next")
    with pytest.raises(ValueError, match="damaged"):
        list(parse_archive(build_archive([record]) + b"\n"))
