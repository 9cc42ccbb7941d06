"""Web archives (WARC) with a dictionary of their own, compressed record by record.

Each archive is one file as the Zstandard profile of WARC describes it: a skippable frame holds
a dictionary built from the archive's own records, and every record follows as a frame of its
own that was compressed with it. Pages of one archive share markup, so a dictionary makes
records smaller that still can be read one at a time. A payload that another page has already is
not stored again: its record is a revisit that names the page holding it.

Spark's text writer stores the files, one archive per row, on any file system the cluster knows;
a task that is repeated replaces its own files. It ends each file with a line feed, which a last
skippable frame takes up. The files keep the names that Spark gives them.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.llm.groups import join_facts, slice_of, slices_needed
from cardrisk.session import work_dir
from cardrisk.sources.tables import read_table

#: Payload bytes after which an archive is closed; a task holds one archive at a time.
ARCHIVE_BYTES = 16 << 20
DICTIONARY_BYTES = 112 << 10
#: Segment and word length of the dictionary builder.
SEGMENT, WORD = 1024, 8
LEVEL = 3
DICTIONARY_FRAME, PADDING_FRAME = 0x184D2A5D, 0x184D2A50

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_URI = "<urn:x-page:{}>"
RECORDS = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def one_line(text: str) -> str:
    """Header values hold no blanks or control characters; they are written as in URLs."""
    return re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", text)


def build_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit without payload if ``refers_to`` names the page that has it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": PAGE_URI.format("" if page_id is None else page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else one_line(url),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Refers-To": None if refers_to is None else PAGE_URI.format(refers_to),
        "WARC-Profile": None if refers_to is None else REVISIT_PROFILE,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def build_archive(records: list[bytes]) -> bytes:
    """The file's bytes, up to the line feed that ends it. Too few records to learn from go without dictionary."""
    start, dictionary = b"", None
    try:
        learned = zstandard.train_dictionary(DICTIONARY_BYTES, records, k=SEGMENT, d=WORD).as_bytes()
    except zstandard.ZstdError:
        pass
    else:
        start = struct.pack("<II", DICTIONARY_FRAME, len(learned)) + learned
        dictionary = zstandard.ZstdCompressionDict(learned)
        dictionary.precompute_compress(level=LEVEL)
    compress = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_checksum=True).compress
    return start + b"".join(map(compress, records)) + struct.pack("<II", PADDING_FRAME, 1)


def _fields(archive: io.BufferedReader) -> dict[bytes, bytes]:
    found = {}
    while line := archive.readline().rstrip(b"\r\n"):
        name, _, value = line.partition(b": ")
        found[name.lower()] = value
    return found


def _page(uri: bytes | None) -> int | None:
    number = re.search(rb"-?\d+", uri or b"")
    return int(number[0]) if number else None


def parse_archive(content: bytes) -> Iterator[tuple]:
    """The records of one file as rows of ``RECORDS``; revisits have no payload.

    Raises ValueError where a stored payload does not fit its length or digest.
    """
    kind, size = struct.unpack_from("<II", content)
    dictionary = zstandard.ZstdCompressionDict(content[8 : 8 + size]) if kind == DICTIONARY_FRAME else None
    frames = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(content, read_across_frames=True)
    archive = io.BufferedReader(frames, 1 << 16)
    while version := archive.readline():
        if version != b"WARC/1.1\r\n":
            raise ValueError(f"no WARC record begins with {version[:20]!r}")
        fields = _fields(archive)
        block = io.BytesIO(archive.read(int(fields[b"content-length"])))
        archive.read(4)
        length = int(_fields(block)[b"content-length"])
        digest = fields[b"warc-payload-digest"].removeprefix(b"sha1:").decode()
        record_type, url = fields[b"warc-type"].decode(), fields.get(b"warc-target-uri")
        payload = block.read() if record_type == "response" else None
        if payload is not None and (len(payload), payload_digest(payload)) != (length, digest):
            raise ValueError(f"the payload of {fields[b'warc-record-id'].decode()} is damaged")
        yield (
            _page(fields[b"warc-record-id"]), None if url is None else url.decode(), record_type,
            _page(fields.get(b"warc-refers-to")), length, digest, payload,
        )


def with_revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Add ``refers_to``: the smallest page_id with the same payload of ``least_bytes`` or more, if that is another page."""
    keyed = pages.withColumn("digest", F.sha1("payload")).withColumn("slice", slice_of(F.struct("page_id", "url")))
    repeated = (
        keyed.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
        .agg(F.count(F.lit(1)).alias("pages"), F.min("page_id").alias("first"), F.min("slice").alias("own"))
        .where("pages > 1").select("digest", "first", slices_needed(F.col("pages"), F.col("own")).alias("slices"))
    )
    other = ~F.col("page_id").eqNullSafe(F.col("first"))
    return join_facts(keyed, repeated, "digest", "left").select("page_id", "url", "payload", F.when(other, F.col("first")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 1024, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Archive ``page_id`` (long), ``url`` and ``html``, replacing the archives in ``folder``.

    Null html is stored as an empty page. Of equal payloads of ``least_revisit_bytes`` or more the
    one of the smallest page_id is stored, and the others refer to it; rows that repeat that
    page_id are stored like it. Rows without page_id or url are stored without them. Other
    columns are left out. An empty table gives no archive.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    wanted = pages.select("page_id", "url", F.coalesce(F.encode("html", "UTF-8"), F.lit(b"")).alias("payload"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def closed(records: list[bytes]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([build_archive(records)], pa.binary())], ["archive"])

        records, size = [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                records.append(build_record(*row, date))
                size += len(records[-1])
                if size >= archive_bytes:
                    yield closed(records)
                    records, size = [], 0
        if records:
            yield closed(records)

    archives = with_revisits(wanted, least_revisit_bytes).mapInArrow(run, "archive binary")
    archives.select(F.col("archive").cast("string")).write.mode("overwrite").option("maxRecordsPerFile", 1).text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in ``folder``, one row each with the columns of ``RECORDS``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in RECORDS.split(", ")]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds, strict=True)], names)

        for content in (value.as_py() for batch in batches for value in batch.column("content")):
            rows, size = [], 0
            for row in parse_archive(content):
                rows.append(row)
                size += len(row[-1] or b"")
                if size >= 1 << 20 or len(rows) >= 4096:
                    yield table(rows)
                    rows, size = [], 0
            if rows:
                yield table(rows)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(run, RECORDS)


def restored_pages(records: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``html`` as archived: revisits get the payload they refer to."""
    # Found by digest too, as a page_id may occur with several payloads.
    key = ["refers_to", "payload_digest"]
    responses = records.where("record_type = 'response'")
    stored = responses.select(F.col("page_id").alias("refers_to"), "payload_digest", F.col("payload").alias("original"))
    revisits = records.where("record_type = 'revisit'").join(stored.dropDuplicates(key), key, "left")
    revisits = revisits.select("page_id", "url", F.decode("original", "UTF-8").alias("html"))
    return responses.select("page_id", "url", F.decode("payload", "UTF-8").alias("html")).unionByName(revisits)


def archived_pages(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Archive every page, each different payload once, and list the records read back from the archives."""
    folder = folder or f"{work_dir(spark, 'archives')}/pages.warc.zst"
    write_archives(read_table(spark, data_dir, "pages"), folder, least_revisit_bytes=0)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
