"""Web archives (WARC 1.1, one gzip member per record): a writer, and a reader that splits files.

A gzip file can't be entered at any place, but each record is a member of its own. The
reader cuts archives into byte ranges, one task each. A task looks for the gzip magic
in its range, takes a candidate for a record only if it decodes to a WARC header, and
reads every record that starts in its range to its end, wherever that is. So each
record is read once, and a large archive by as many tasks as there are ranges.

Archives are opened through Arrow's filesystems, which know local and mounted paths,
HDFS and object stores by their URI.
"""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.session import materialize, run_dir

MAGIC = b"\x1f\x8b\x08"
CHUNK = 1 << 16
LEVEL = 4

RECORD = (
    "file string, position long, record_type string, record_id string, target_uri string, "
    "refers_to string, payload_digest string, payload_bytes long, payload binary"
)


def payload_digest(payload: bytes) -> str:
    """Base32 of the SHA-1, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


def record_bytes(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One archive record: a response with its payload, or a revisit that names an earlier one."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Refers-To": refers_to and f"<{refers_to}>",
        "WARC-Profile": refers_to and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(http) + (0 if refers_to else len(payload)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items() if value is not None)
    packer = zlib.compressobj(LEVEL, wbits=31)
    content = b"".join([b"WARC/1.1\r\n", lines.encode(), b"\r\n", http, b"" if refers_to else payload, b"\r\n\r\n"])
    return packer.compress(content) + packer.flush()


def write_archives(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Writes (page_id, url, html) to archives in the shared folder; returns their file and length.

    Of pages with equal payloads of at least ``least_bytes``, the one with the least
    id is written as a response and the others as revisits of it. A null html is an
    empty payload, a null url is left out, a page without an id is always a response.
    Rows may repeat, and pages share an id; each row has a record of its own.
    Each task writes a file under a name of its own. Only files of tasks that Spark
    counts as done are returned, so a task that runs twice leaves no double records.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"))
    keys = pages.where("page_id is not null").where(F.octet_length("payload") >= least_bytes)
    digest = F.unhex(F.sha1("payload"))
    keys = materialize(keys.select("page_id", digest.alias("digest")).distinct(), "warc")
    first = keys.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # Spark knows the size of this written table, and sends it to all tasks only if it is small.
    revisits = materialize(
        keys.join(first, "digest").where(F.col("page_id") > F.col("first")).select(F.col("page_id").alias("revisit"), "digest", "first"), "warc"
    )
    folder = f"{run_dir(spark, 'warc')}/archives"
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = _open_folder(folder)
        system.create_dir(path, recursive=True)
        name, length = f"{uuid.uuid4().hex}.warc.gz", 0
        with system.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                for page, url, payload, first in batch.itertuples(index=False):
                    refers_to = None if first is None else f"urn:page:{first}"
                    length += out.write(
                        record_bytes(f"urn:page:{'' if page is None else page}", url, payload, refers_to, date)
                    )
        yield pd.DataFrame({"file": [f"{folder}/{name}"], "length": [length]})

    joined = pages.join(revisits, (F.col("page_id") == F.col("revisit")) & (digest == F.col("digest")), "left").select(
        F.col("page_id").cast("string"), "url", "payload", F.col("first").cast("string")
    )
    return materialize(joined.mapInPandas(write, "file string, length long"), "warc")


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The ``.warc.gz`` files under a folder: file, length."""
    system, path = _open_folder(folder)
    found = system.get_file_info(fs.FileSelector(path, recursive=True))
    root = folder.rstrip("/").removesuffix(path.rstrip("/"))
    rows = [(root + f.path, f.size) for f in found if f.is_file and f.path.endswith(".warc.gz")]
    return spark.createDataFrame(rows, "file string, length long")


def _member(source, data: bytes, at: int) -> tuple[bytes, int] | None:
    """The record whose gzip member starts at ``at`` of ``data`` and where it ends; None if there is none.

    ``source`` continues after ``data``.
    """
    unpacker, parts, used, known = zlib.decompressobj(31), [], at, False
    behind = len(data)
    while not unpacker.eof:
        chunk = data[used : used + CHUNK]
        if not chunk:
            source.seek(source.start + behind)
            chunk = source.read(CHUNK)
            behind += len(chunk)
            if not chunk:
                return None
        else:
            used += len(chunk)
        try:
            parts.append(unpacker.decompress(chunk))
        except zlib.error:
            return None
        if not known and parts[-1]:
            known = b"".join(parts)[:5] == b"WARC/"
            if not known and sum(map(len, parts)) >= 5:
                return None
    end = (used if behind == len(data) else behind) - len(unpacker.unused_data)
    return b"".join(parts), end


class _Source:
    """An open file and the place where a range starts in it."""

    def __init__(self, file, start: int):
        self.file, self.start, self.seek, self.read = file, start, file.seek, file.read


def _parsed(content: bytes) -> tuple | None:
    head, _, block = content.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    kind = fields.get("warc-type")
    if kind is None or not fields.get("content-length", "").isdigit():
        return None
    block = block[: int(fields["content-length"])]
    payload, size = block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        said = [x.partition(b":")[2].strip() for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")]
        size = len(payload)
    revisit = kind == "revisit"
    if revisit:
        size = int(said[0]) if said and said[0].isdigit() else None
    inner = lambda name: fields[name].strip("<>") if name in fields else None
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else payload_digest(payload)
    return (
        kind, inner("warc-record-id"), fields.get("warc-target-uri"), inner("warc-refers-to"),
        digest, size, None if revisit else payload,
    )


def range_records(file: str, start: int, end: int) -> Iterator[tuple]:
    """The records that start at a byte from ``start`` to before ``end``, as rows of ``RECORD``."""
    system, path = _open_folder(file)
    with system.open_input_file(path) as opened:
        source = _Source(opened, start)
        source.seek(start)
        data = source.read(end - start + len(MAGIC) - 1)
        at = data.find(MAGIC)
        while 0 <= at < end - start:
            found = _member(source, data, at)
            record = found and _parsed(found[0])
            if record:
                yield file, start + at, *record
            at = data.find(MAGIC, found[1] if record else at + 1)


def read_archives(archives: DataFrame, range_bytes: int | None = None) -> DataFrame:
    """Every record of the archives (file, length), columns as in ``RECORD``.

    Ranges have the size of Spark's own file splits unless given. What isn't a
    gzip member with a WARC header is passed over. The payload of a revisit is
    null; its digest and length are those that the record states.
    """
    spark = archives.sparkSession
    if range_bytes is None:
        setting = spark.conf.get("spark.sql.files.maxPartitionBytes")
        range_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(setting)
    ranges = archives.where("length > 0").select(
        "file", "length", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))).alias("start")
    )

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [column.split()[0] for column in RECORD.split(", ")]
        for batch in batches:
            for file, length, start in batch.itertuples(index=False):
                rows, held = [], 0
                for record in range_records(file, start, min(start + range_bytes, length)):
                    rows.append(record)
                    held += record[7] or 0
                    if held > 1 << 24:
                        yield pd.DataFrame(rows, columns=names)
                        rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=names)

    # One task for each range.
    return ranges.repartition(max(ranges.count(), 1)).mapInPandas(read, RECORD)


def archive_report(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Writes pages to archives, reads them back, and tells what stands there for each page."""
    page = lambda name: F.regexp_extract(name, "^urn:page:(.+)$", 1).try_cast("long")
    return read_archives(write_archives(pages, least_bytes)).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
    )
