"""Web archives: WARC files written from and read into a table of record chunks.

A payload never has to be in memory whole. It travels as rows of record
identifier, chunk number and at most 64 KB of bytes, both on the way into the
archive and out of it. Each row that is read carries the SHA-1 of its record's
payload so far, so the last chunk's digest is that of the whole payload.
Records are gzip members of their own, as crawlers write them.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.sources.tables import ensure_checkpoint_dir, load, output_dir

CHUNK_BYTES = 64 << 10
FILE_BYTES = 256 << 20
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "file string, records long, bytes long"
CHUNKS = ("record_id string, record_type string, refers_to string, target_uri string, chunk long, data binary, "
          "payload_bytes long, digest string, last boolean")


def to_records(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html",
               min_revisit_bytes: int = 0) -> DataFrame:
    """Decide for each page whether it is a response or revisits an equal payload.

    Of the pages with equal payloads of at least ``min_revisit_bytes`` bytes,
    the one with the largest key is the response (each one, if rows repeat it).
    A null page is an empty payload. The narrow digests are grouped first, and
    the payloads are shuffled once to meet the outcome.
    """
    payload = F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8")
    rows = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), payload.alias("payload")).withColumns(
        {"sha1": F.sha1("payload"), "octets": F.octet_length("payload").cast("long")})
    largest = (rows.filter(F.col("octets") >= min_revisit_bytes).groupBy("sha1")
               .agg(F.max("id").alias("kept"), F.count(F.lit(1)).alias("copies")).filter("copies > 1").drop("copies"))
    revisit = F.col("kept").isNotNull() & ~F.col("id").eqNullSafe(F.col("kept"))
    return rows.join(largest, "sha1", "left").select(
        "id", "url", "sha1", "octets", F.when(revisit, F.col("kept")).alias("refers_to"),
        F.when(~revisit, F.col("payload")).alias("payload"))


def to_chunks(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Cut payloads into rows of ``chunk_bytes``, in order; a record without bytes keeps one row."""
    starts = F.sequence(F.lit(0), F.greatest(F.coalesce(F.octet_length("payload"), F.lit(0)) - 1, F.lit(0)), F.lit(chunk_bytes))
    return records.select("*", F.posexplode(starts).alias("chunk", "_from")).withColumn(
        "data", F.substring("payload", F.col("_from") + 1, F.lit(chunk_bytes))).drop("payload", "_from")


def _uri(url: str | None) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "urn:unknown")


def _head(record: dict, date: str) -> bytes:
    """The WARC and HTTP header fields of a record."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {record['octets']}\r\n\r\n").encode()
    revisit = record["refers_to"] is not None
    fields = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:record:{record['id']}>",
        f"WARC-Date: {date}", f"WARC-Target-URI: {_uri(record['url'])}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(record['sha1'])).decode()}",
        *([f"WARC-Refers-To: <urn:record:{record['refers_to']}>", f"WARC-Profile: {IDENTICAL}"] if revisit else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + (0 if revisit else record['octets'])}",
    ]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + http


def write_archives(records: DataFrame, folder: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write records to gzip WARC files in ``folder``; returns a manifest with one row per file.

    Each task writes files of its own under new names, so a task that is
    repeated leaves at most an unlisted file behind. ``folder`` must be one that
    all executors reach, as a path or a URI that Arrow's file systems know.
    """
    ensure_checkpoint_dir(records.sparkSession)
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator) -> Iterator:
        import pyarrow as pa
        from pyarrow import fs

        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        out, name, count, size, member = None, "", 0, 0, None

        def listed() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pydict({"file": [name], "records": [count], "bytes": [size]})

        def put(data: bytes) -> None:
            nonlocal size
            out.write(data)
            size += len(data)

        for batch in batches:
            for record in batch.to_pylist():
                if record["chunk"] == 0:
                    if member:
                        put(member.compress(b"\r\n\r\n") + member.flush())
                    if out and size >= file_bytes:
                        yield listed()
                        out = None
                    if not out:
                        name, count, size = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                        out = system.open_output_stream(f"{root}/{name}", compression=None)
                    member = zlib.compressobj(1, wbits=31)
                    put(member.compress(_head(record, date)))
                    count += 1
                put(member.compress(record["data"] or b""))
        if out:
            put(member.compress(b"\r\n\r\n") + member.flush())
            yield listed()

    return to_chunks(records).mapInArrow(write, MANIFEST).checkpoint()


def read_archives(manifest: DataFrame, folder: str, payloads: bool = True, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunk table of the files in ``manifest``, without the bytes themselves on request.

    Each row has its record's identifier, chunk number and bytes, and
    ``payload_bytes`` and ``digest`` of the payload up to its end. A revisit has
    one row with the size and digest of the payload that it refers to. A payload
    that does not match the digest in its header is an error.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = to_arrow_schema(StructType.fromDDL(CHUNKS))

    def read(batches: Iterator) -> Iterator:
        import pyarrow as pa
        from pyarrow import fs

        system, root = fs.FileSystem.from_uri(folder)
        rows, held = [], 0
        for batch in batches:
            for name in batch.column("file").to_pylist():
                with system.open_input_stream(f"{root}/{name}", compression=None) as raw:
                    stream = io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 17)
                    for row in _chunks(stream, chunk_bytes):
                        held += len(row["data"])
                        rows.append(row if payloads else row | {"data": None})
                        if len(rows) >= 5_000 or payloads and held >= 16 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return manifest.mapInArrow(read, CHUNKS)


def _fields(stream: io.BufferedReader) -> dict[str, str]:
    fields = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _identifier(value: str | None) -> str | None:
    found = (value or "").removeprefix("<urn:record:").removesuffix(">")
    return None if found in ("", "None") else found


def _chunks(stream: io.BufferedReader, chunk_bytes: int) -> Iterator[dict]:
    """Read one record after another, never more than a chunk of its payload at a time."""
    while stream.readline():  # the version line
        fields = _fields(stream)
        stream.readline()  # the HTTP status
        http = _fields(stream)
        sha1, octets = hashlib.sha1(), int(http["content-length"])
        wanted = fields["warc-payload-digest"].removeprefix("sha1:")
        row = {"record_id": _identifier(fields["warc-record-id"]), "record_type": fields["warc-type"],
               "refers_to": _identifier(fields.get("warc-refers-to")), "target_uri": fields["warc-target-uri"]}
        if row["record_type"] == "revisit":
            yield row | {"chunk": 0, "data": b"", "payload_bytes": octets, "digest": wanted, "last": True}
        else:
            done, number = 0, 0
            while number == 0 or done < octets:
                data = stream.read(min(chunk_bytes, octets - done))
                if done + len(data) < octets and not data:
                    raise ValueError(f"record {row['record_id']} is cut short")
                sha1.update(data)
                done += len(data)
                digest = base64.b32encode(sha1.digest()).decode()
                if done == octets and digest != wanted:
                    raise ValueError(f"record {row['record_id']} does not match its digest")
                yield row | {"chunk": number, "data": data, "payload_bytes": done, "digest": digest, "last": done == octets}
                number += 1
        stream.read(4)  # the two line breaks that end a record


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all of ``pages`` to WARC files in the shared folder and read them back.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to,
    one row per page, all taken from the archives.
    """
    pages = load(spark, tables_dir, "pages").select("page_id", "url", "html")
    kind = pages.schema["page_id"].dataType
    folder = output_dir(spark, "web-archives")
    chunks = read_archives(write_archives(to_records(pages), folder), folder, payloads=False)
    return chunks.filter("last").select(
        F.col("record_id").cast(kind).alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
        "record_type", F.col("refers_to").cast(kind).alias("refers_to"))
