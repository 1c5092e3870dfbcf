"""Web archives compressed with a dictionary of their own, and reading them back.

An archive starts with a skippable Zstandard frame that holds the dictionary,
trained on the archive's own records; then each record is a frame of its own,
so that one can be read alone.  Pages with the same content of some length are
stored once: the others become ``revisit`` records that refer to it.

Archives are written by Spark's text writer, one archive per file, so they land
on any file system that Spark reaches and a repeated task leaves no second copy.
The writer ends each file with a separator; an empty skippable frame serves as
that, which readers pass over.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.frames import corpus_table, saved
from larder.session import work_dir

DICTIONARY_MAGIC = 0x184D2A5D
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
# Uncompressed bytes of an archive, the dictionary's size, and the records' bytes it is trained on.
ARCHIVE_BYTES = 8 << 20
DICTIONARY_BYTES = 64 << 10
TRAINING_BYTES = 2 << 20
READ_BYTES = 16 << 10
# Repeated contents whose owners are sent to every task, about 60 bytes each.
COMMON_CONTENTS = 500_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def one_line(text: str) -> str:
    return " ".join(text.split())


def header(first: str, fields: list[tuple[str, object]]) -> bytes:
    return "\r\n".join([first, *(f"{k}: {v}" for k, v in fields if v is not None), "", ""]).encode()


def record(page_id: int | None, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None, written: str) -> bytes:
    """A response record, or a revisit record when ``refers_to`` is given; that one needs no ``payload``, only its ``size``."""
    http = header("HTTP/1.1 200 OK", [("Content-Type", "text/html; charset=utf-8"), ("Content-Length", size)])
    block = http if refers_to is not None else http + payload
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {digest}')}>"),
        ("WARC-Date", written),
        ("WARC-Target-URI", None if url is None else one_line(url)),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("WARC-Profile", None if refers_to is None else REVISIT_PROFILE),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(block)),
        ("Page-ID", page_id),
        ("Refers-To-Page-ID", refers_to),
    ]
    return header("WARC/1.1", fields) + block + b"\r\n\r\n"


def archive(records: list[bytes], level: int = 6) -> bytes:
    """The records as frames behind their dictionary; too few records to train on get none."""
    step = max(1, sum(map(len, records)) // TRAINING_BYTES)
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, [r[: 1 << 17] for r in records[::step]])
    except zstandard.ZstdError:
        dictionary = None
    compress = zstandard.ZstdCompressor(level=level, dict_data=dictionary, write_checksum=True).compress
    raw = dictionary.as_bytes() if dictionary else b""
    return b"".join([struct.pack("<II", DICTIONARY_MAGIC, len(raw)), raw, *map(compress, records)])


def frames(content: bytes) -> Iterator[bytes]:
    """The uncompressed records of an archive."""
    size = struct.unpack_from("<I", content, 4)[0]
    raw, at = content[8 : 8 + size], 8 + size
    expand = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(raw) if raw else None)
    view = memoryview(content)
    while at < len(content):
        magic, size = struct.unpack_from("<II", content, at)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            at += 8 + size
            continue
        one, parts = expand.decompressobj(), []
        while not one.eof:
            parts.append(one.decompress(view[at : at + READ_BYTES]))
            at += READ_BYTES
        at = min(at, len(content)) - len(one.unused_data)
        yield b"".join(parts)


def parsed(data: bytes) -> tuple:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to, payload) of a record.

    A response's size and digest are taken from its payload itself.
    """
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page, source = fields.get("Page-ID"), fields.get("Refers-To-Page-ID")
    if fields["WARC-Type"] == "response":
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    else:
        size, digest = int(http.rpartition(b"Content-Length: ")[2]), fields["WARC-Payload-Digest"][5:]
        payload = None
    return page and int(page), size, digest, fields["WARC-Type"], source and int(source), payload


def with_originals(pages: DataFrame, shortest: int = 1000, common: int = COMMON_CONTENTS) -> DataFrame:
    """(page_id, url, html, size, digest, refers_to): pages and the page that holds their content, if it is another.

    Of equal contents of at least ``shortest`` bytes, the largest page_id keeps
    it; the others' html is ''.  The ``common`` most repeated contents are
    looked up where the pages are read.  Only if there are more does page text
    move, and then no content with many copies is among it.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.octet_length(html).alias("size"), F.sha1(F.encode(html, "UTF-8")).alias("digest"))
    owners = saved(
        rows.where(F.col("size") >= shortest).groupBy("digest").agg(F.max("page_id").alias("owner"), F.count("*").alias("copies")).where("copies > 1"))
    most = saved(owners.orderBy(F.desc("copies"), "digest").limit(common)).drop("copies")
    refers_to = F.when(F.col("owner") != F.coalesce("page_id", F.lit(-1)), F.col("owner"))
    rows = rows.join(F.broadcast(most), "digest", "left").withColumn("refers_to", refers_to)
    if owners.count() > common:
        # Pages whose content has been found get a key of their own, so they don't meet in one task.
        rows = rows.withColumn("key", F.when(F.col("owner").isNull(), F.col("digest")).otherwise(F.coalesce(F.col("page_id").cast("string"), F.lit(""))))
        rows = rows.withColumn("html", F.when(F.col("refers_to").isNull(), F.col("html"))).drop("owner")
        others = owners.join(F.broadcast(most), "digest", "left_anti").select(F.col("digest").alias("key"), "owner")
        rows = rows.join(others, "key", "left").withColumn("refers_to", F.coalesce("refers_to", refers_to))
    kept = F.when(F.col("refers_to").isNull(), F.col("html")).otherwise("")
    return rows.select("page_id", "url", kept.alias("html"), "size", "digest", "refers_to")


def write_archives(pages: DataFrame, path: str, written: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id, url, html) as archives under ``path``.

    A null html is an empty payload, a null url leaves out the target, and
    repeated rows give a record each.  ``written`` is the records' date, the
    same in a repeated task.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size = [], 0
        for batch in batches:
            for page_id, url, html, length, digest, refers_to in batch.itertuples(index=False):
                number = lambda x: None if pd.isna(x) else int(x)
                waiting.append(record(number(page_id), url, html.encode(), length, digest, number(refers_to), written))
                size += len(waiting[-1])
                if size >= ARCHIVE_BYTES:
                    yield pd.DataFrame({"value": [archive(waiting)]})
                    waiting, size = [], 0
        if waiting:
            yield pd.DataFrame({"value": [archive(waiting)]})

    # Ids as text: pandas would turn longs with nulls into floats.
    rows = with_originals(pages).select(F.col("page_id").cast("string"), "url", "html", "size", "digest", F.col("refers_to").cast("string"))
    files = rows.mapInPandas(run, "value binary").select(F.col("value").cast("string").alias("value"))
    files.write.option("lineSep", EMPTY_FRAME).option("maxRecordsPerFile", 1).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record under ``path``: page_id, payload_bytes, payload_digest, record_type, refers_to, payload."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in PAGE.split(", ")]
        for batch in batches:
            for content in batch["content"]:
                rows = pd.DataFrame([parsed(r) for r in frames(content)], columns=names)
                yield rows.astype({"page_id": "Int64", "refers_to": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInPandas(run, PAGE)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as archives, read them back, and report every record."""
    path = work_dir(spark, "archives")
    write_archives(corpus_table(spark, root, "pages"), path)
    return read_archives(spark, path).drop("payload")
