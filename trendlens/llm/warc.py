"""Web archives (WARC) that can be read record by record.

Spark writes pages as archives of one gzip stream each, the way archives often
arrive: small, but readable only from the start. The normaliser inflates such a
stream once, rewrites every record as a gzip member of its own, and returns an
index of where each record lies, which is kept beside the archives. Any record can
then be read by itself.

A payload that several pages share is stored under the smallest page id: that page
is the response, and the others revisit it. Each row gives one record, decided by
its own payload, so a page captured twice can be a response and a revisit; a row
that repeats both id and payload of a response is a response too. A page without
an id has the record id ``urn:x-page:unknown``, and no other page refers to it.

Tasks open archives by their address, so they work on local, HDFS, S3 and other
stores that pyarrow knows. A rewritten archive depends on its source alone and
appears under its name only when complete, so a lost task can simply run again.
Memory is bounded by the largest record when reading, and by a buffer when
normalising.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from trendlens.runtime import run_folder
from trendlens.sources.tables import table_path

#: A task reads back records of about so many bytes.
TASK_BYTES = 128 << 20
CHUNK = 1 << 20
GZIP = 31  #: zlib's window bits for gzip members
LEVEL = 4
RECORD_ID, NO_PAGE = "urn:x-page:", "unknown"
INDEX = "archive string, offset long, length long, record_type string, record_id string"


def sha1_base32(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1 digest: four times forty bits."""
    digest = F.sha1(payload)
    digits = F.concat(*[F.lpad(F.conv(F.substring(digest, k, 10), 16, 32), 8, "0") for k in (1, 11, 21, 31)])
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _lines(*lines) -> Column:
    return F.concat(*[part for line in lines for part in (*line, F.lit("\r\n"))], F.lit("\r\n"))


def write_streams(pages: DataFrame, folder: str, captured: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> None:
    """Write page_id, url and html as WARC records, one gzip stream per part file of ``folder``/streams.

    A null html is an empty payload. Payloads under ``least_bytes`` are stored each time.
    """
    spark = pages.sparkSession
    payload = F.coalesce("html", F.lit(""))
    named = pages.select("page_id", "url", payload.alias("payload"), F.octet_length(payload).alias("size"),
                         sha1_base32(payload).alias("digest"))
    first = (named.where(F.col("size") >= least_bytes).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("pages")))
    # Written, so that Spark sees how few they are before it plans the join with the pages.
    first.where("pages > 1 and first is not null").select("digest", "first").write.parquet(posixpath.join(folder, "shared"))
    shared = spark.read.parquet(posixpath.join(folder, "shared"))

    def urn(page: str) -> Column:
        return F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce(F.col(page).cast("string"), F.lit(NO_PAGE)), F.lit(">"))

    again = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    http = _lines([F.lit("HTTP/1.1 200 OK")], [F.lit("Content-Type: text/html; charset=utf-8")],
                  [F.lit("Content-Length: "), F.col("size").cast("string")])
    body = F.when(again, http).otherwise(F.concat(http, F.col("payload")))
    address = F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20\x7f]", "%20")
    head = _lines([F.lit("WARC/1.1")], [F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")],
                  [F.lit("WARC-Record-ID: "), urn("page_id")], [F.lit(f"WARC-Date: {captured}")],
                  [F.lit("WARC-Target-URI: "), address], [F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")],
                  [F.when(again, F.concat(F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/"
                                                "identical-payload-digest\r\nWARC-Refers-To: "), urn("first"), F.lit("\r\n")))
                   .otherwise(""), F.lit("Content-Type: application/http;msgtype=response")],
                  [F.lit("Content-Length: "), F.octet_length(body).cast("string")])
    (named.join(shared, "digest", "left").select(F.concat(head, body, F.lit("\r\n")).alias("record"))
     .write.option("lineSep", "\r\n").option("compression", "gzip").text(posixpath.join(folder, "streams")))


def _opened(address: str) -> tuple[fs.FileSystem, str]:
    """The store of an address as Spark gives it, and the path in it."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", re.sub("^file:/+", "file:///", address)))


def _head(stream: gzip.GzipFile) -> bytes:
    """A record's header with the blank line that ends it; empty at the end of the archive."""
    lines = [stream.readline()]
    while lines == [b"\r\n"]:
        lines = [stream.readline()]
    while lines[-1] not in (b"\r\n", b""):
        lines.append(stream.readline())
    if len(lines) > 1 and not lines[-1]:
        raise ValueError("the archive ends within a record's header")
    return b"".join(lines)


def _body(stream: gzip.GzipFile, size: int) -> Iterator[bytes]:
    while size:
        part = stream.read(min(size, CHUNK))
        if not part:
            raise ValueError("the archive ends within a record")
        size -= len(part)
        yield part


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ":" in line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _rewrite(source: str, target: str) -> Iterator[tuple]:
    """Rewrite one archive and yield the index rows of its records."""
    store, path = _opened(source)
    kept, place = _opened(target)
    kept.create_dir(posixpath.dirname(place), recursive=True)
    unfinished, offset = f"{place}.{uuid.uuid4().hex}.part", 0
    with store.open_input_stream(path, compression=None) as file, kept.open_output_stream(unfinished, compression=None) as out:
        stream = gzip.GzipFile(fileobj=file)
        while head := _head(stream):
            fields, member, length = _fields(head), zlib.compressobj(LEVEL, zlib.DEFLATED, GZIP), 0
            for part in chain([head], _body(stream, int(fields["content-length"]) + 4)):
                length += out.write(member.compress(part))
            length += out.write(member.flush())
            yield target, offset, length, fields["warc-type"], fields["warc-record-id"]
            offset += length
    kept.move(unfinished, place)


def normalise(spark: SparkSession, streams: str, folder: str) -> DataFrame:
    """Rewrite the gzip archives of ``streams`` into ``folder``/archives; returns the index, kept in ``folder``/index."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(streams).select("path")
    archives = posixpath.join(folder, "archives")

    def rewritten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p.as_py() for batch in batches for p in batch.column(0)):
            name = re.sub(r"(\.txt|\.warc)?\.gz$", ".warc.gz", posixpath.basename(path))
            yield from _batches(_rewrite(path, posixpath.join(archives, name)), INDEX)

    index = posixpath.join(folder, "index")
    files.repartition(max(1, files.count())).mapInArrow(rewritten, INDEX).write.parquet(index)
    return spark.read.parquet(index)


def _batches(rows: Iterator[tuple], schema: str, size: int = 1000) -> Iterator[pa.RecordBatch]:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    columns = [column.split() for column in schema.split(", ")]
    held: list[tuple] = []

    def packed():
        return pa.RecordBatch.from_arrays([pa.array(values, kinds[kind]) for values, (_, kind) in zip(zip(*held), columns)],
                                          [name for name, _ in columns])

    for row in rows:
        held.append(row)
        if len(held) == size:
            yield packed()
            held = []
    if held:
        yield packed()


def _page(urn: str | None) -> int | None:
    page = (urn or "").strip("<>").removeprefix(RECORD_ID)
    return int(page) if page and page != NO_PAGE else None


def read_records(index: DataFrame, with_payload: bool = False) -> DataFrame:
    """Read the records that ``index`` lists, each from its own place in its archive.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to, for revisits those of the payload that
    they stand for; with ``with_payload`` also the payload, which is null for revisits.
    """
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    schema += ", payload binary" * with_payload

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        name = file = None
        for batch in batches:
            for archive, offset, length in zip(*(column.to_pylist() for column in batch.columns)):
                if archive != name:
                    store, path = _opened(archive)
                    name, file = archive, store.open_input_file(path)
                file.seek(offset)
                head, _, block = zlib.decompress(file.read(length), GZIP).partition(b"\r\n\r\n")
                fields = _fields(head)
                http, _, payload = block[:int(fields["content-length"])].partition(b"\r\n\r\n")
                row = _page(fields["warc-record-id"]), fields["warc-type"], _page(fields.get("warc-refers-to"))
                if row[1] == "revisit":
                    size, digest, payload = int(_fields(http)["content-length"]), fields["warc-payload-digest"][5:], None
                else:
                    size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
                yield (row[0], size, digest, *row[1:], payload)[:5 + with_payload]

    size = index.agg(F.count_distinct("archive").alias("archives"), F.coalesce(F.sum("length"), F.lit(0)).alias("bytes")).first()
    # Spark would size the tasks by the index, which is tiny, not by the archives that they read.
    tasks = max(1, size["archives"], size["bytes"] // TASK_BYTES)
    return (index.select("archive", "offset", "length").repartitionByRange(tasks, "archive", "offset")
            .sortWithinPartitions("archive", "offset")
            .mapInArrow(lambda batches: _batches(records(batches), schema, 64 if with_payload else 1000), schema))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the ``pages`` table, normalise the archives, and describe every record as read back from them."""
    work = run_folder(spark, "archive")
    write_streams(spark.read.parquet(table_path(folder, "pages")), work)
    return read_records(normalise(spark, posixpath.join(work, "streams"), work))
