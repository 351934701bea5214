"""Web archives in the WARC format, compressed with a Zstandard dictionary.

Every archive starts with a skippable Zstandard frame that holds a dictionary built
from the archive's own records. Each record is a frame of its own, so a reader can
start at any of them, and the dictionary makes up for what small frames lose. Equal
payloads are stored once: later captures become revisit records.

Spark's text writer puts the frames into files, with an empty skippable frame as the
line separator. Archives are so written to any file system that Spark reaches, and
a lost task leaves no partial file behind.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.text import durable, sized_for_join
from txnrisk.sources.tables import read_table
from txnrisk.sources.workspace import run_stamp, shared_path

DICTIONARY_MAGIC = 0x184D2A5D
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0)
DICTIONARY_BYTES = 64 << 10
#: Record bytes, from the start of an archive, that its dictionary is built from.
TRAINING_BYTES = 4 << 20
ARCHIVE_BYTES = 64 << 20
LEAST_REVISITED = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:page:"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def _record(page: pd.Series) -> bytes:
    """One WARC record; a revisit holds the HTTP head only."""
    revisit = page.refers_to is not None
    block = HTTP_HEAD if revisit else HTTP_HEAD + page.html.encode()
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{RECORD_ID}{page.id or ''}>",
        f"WARC-Date: {page.captured}",
        f"WARC-Target-URI: {page.url}",
        f"WARC-Payload-Digest: sha256:{page.digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <{RECORD_ID}{page.refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A trained dictionary, or the records' own start where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=256, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(records)[:DICTIONARY_BYTES], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def _frames(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The frames of one archive: the dictionary, then every record."""
    waiting, size, compressor = [], 0, None
    for batch in batches:
        frames = []
        for page in batch.itertuples():
            record = _record(page)
            if compressor:
                frames.append(compressor.compress(record))
                continue
            waiting.append(record)
            size += len(record)
            if size >= TRAINING_BYTES:
                head, compressor = _start(waiting)
                frames += [head, *map(compressor.compress, waiting)]
                waiting = []
        yield pd.DataFrame({"frame": frames})
    if waiting:
        head, compressor = _start(waiting)
        yield pd.DataFrame({"frame": [head, *map(compressor.compress, waiting)]})


def _start(records: list[bytes]) -> tuple[bytes, zstandard.ZstdCompressor]:
    dictionary = build_dictionary(records)
    content = dictionary.as_bytes()
    head = struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content
    return head, zstandard.ZstdCompressor(level=6, dict_data=dictionary)


def write_archives(pages: DataFrame, folder: str, captured: str) -> None:
    """Write ``pages`` (page_id, url, html) to archives of about 64 MB of pages in ``folder``.

    Among pages with equal html of at least 100 bytes, that with the smallest id is
    stored and the others refer to it. Null html is an empty payload. ``captured``
    is the records' date, e.g. 2025-01-31T00:00:00Z. A page without a URL gets its
    record's name; blanks and control characters in URLs are percent-encoded away.
    """
    html = F.coalesce("html", F.lit(""))
    digest = F.sha2(html.cast("binary"), 256)
    facts = durable(pages.select("page_id", F.octet_length(html).alias("bytes"), digest.alias("digest")))
    total = facts.agg(F.sum("bytes")).first()[0] or 0
    first = facts.where((F.col("bytes") >= LEAST_REVISITED) & F.col("page_id").isNotNull()).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "first")
    records = (
        pages.select("page_id", "url", html.alias("html"), digest.alias("digest"))
        .join(sized_for_join(first), "digest", "left")
        .repartition(max(1, -(-total // ARCHIVE_BYTES)), "page_id")
        .select(F.col("page_id").cast("string").alias("id"), "html", "digest",
                F.coalesce(F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20"),
                           F.concat(F.lit(RECORD_ID), F.col("page_id").cast("string")), F.lit(RECORD_ID)).alias("url"),
                F.when(F.col("first") != F.col("page_id"), F.col("first").cast("string")).alias("refers_to"),
                F.lit(captured).alias("captured"))
    )
    frames = records.mapInPandas(_frames, "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", EMPTY_FRAME.decode()).text(folder)


def records_in(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and payload of every record of an archive."""
    magic, size = struct.unpack_from("<II", archive)
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive does not start with a dictionary frame")
    dictionary = zstandard.ZstdCompressionDict(archive[8 : 8 + size])
    with zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(archive[8 + size :], read_across_frames=True) as text:
        waiting = b""
        while True:
            while b"\r\n\r\n" not in waiting:
                more = text.read(1 << 20)
                if not more:
                    return
                waiting += more
            head, _, waiting = waiting.partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            length = int(fields["Content-Length"])
            while len(waiting) < length + 4:
                waiting += text.read(max(1 << 20, length + 4 - len(waiting)))
            yield fields, waiting[:length].partition(b"\r\n\r\n")[2]
            waiting = waiting[length + 4 :]


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    name = lambda field: field[len(RECORD_ID) + 1 : -1] or None if field else None
    for batch in batches:
        for archive in batch["content"]:
            rows = []
            for fields, payload in records_in(archive) if archive else ():
                revisit = fields["WARC-Type"] == "revisit"
                digest = fields["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest()
                rows.append((name(fields["WARC-Record-ID"]), None if revisit else len(payload), digest,
                             fields["WARC-Type"], name(fields.get("WARC-Refers-To"))))
            yield pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: page_id, payload_bytes, payload_digest, record_type and refers_to.

    A revisit's payload is that of the record that it refers to.
    """
    files = spark.read.format("binaryFile").load(folder).select("content")
    found = durable(files.mapInPandas(
        _read, "page_id string, payload_bytes bigint, payload_digest string, record_type string, refers_to string"))
    revisited = found.where("refers_to is not null").select(F.col("refers_to").alias("_id")).distinct()
    stored = found.join(revisited, F.col("page_id") == F.col("_id")).select("_id", F.col("payload_bytes").alias("_bytes"))
    return found.join(sized_for_join(stored), F.col("refers_to") == F.col("_id"), "left").select(
        F.col("page_id").cast("bigint"), F.coalesce("payload_bytes", "_bytes").alias("payload_bytes"),
        "payload_digest", "record_type", F.col("refers_to").cast("bigint"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to archives and list what the archives hold."""
    folder = shared_path(spark, "warc", run_stamp())
    write_archives(read_table(spark, tables, "pages"), folder, "2025-01-01T00:00:00Z")
    return read_archives(spark, folder)
