"""WARC archives written from and read into a table of payload chunks.

A record's payload travels as rows of record id and chunk number, so neither
side ever holds an oversized record: the writer appends chunk after chunk, and
the reader hands them on with the length and digest of the payload so far.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm.shared import same, text_of, written
from tidelog.session import new_work_path, ship_package

CHUNK = 1 << 20
_HELD = 8 << 20  # bytes of chunks in one batch of rows
_NAME = "urn:page:"
CHUNKS = ("record_id string, record_type string, refers_to string, target string, chunk int, last boolean,"
          " payload_bytes long, payload_digest string, data binary")


def record_table(pages: DataFrame, id_column: str = "page_id", url: str = "url", payload: str = "html",
                 revisit_from: int = 0) -> DataFrame:
    """One row per payload chunk, ready for `write_archives`.

    Among records with equal payloads of at least `revisit_from` bytes, the one
    with the largest id is the response and the others revisit it; they carry
    no data.  A null payload is empty.  Rows without an id are responses.
    Repeated rows give repeated records.
    """
    rows = pages.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{url}`").cast("string").alias("target"),
                        text_of(payload).cast("binary").alias("data"))
    rows = rows.withColumn("payload_bytes", F.octet_length("data").cast("long")).withColumn("content", F.sha2("data", 256))
    responses = written(
        rows.where((F.col("payload_bytes") >= revisit_from) & F.col("id").isNotNull())
        .groupBy("content").agg(F.max("id").alias("response"), F.count("*").alias("n"))
        .where("n > 1").select("content", "response"), "equal-payloads")
    revisit = F.col("response").isNotNull() & F.col("id").isNotNull() & ~same(F.col("id"), F.col("response"))
    size = F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    return (
        rows.join(responses, "content", "left")
        .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(size / CHUNK) - 1, F.lit(0)).cast("int"))))
        .select(
            F.col("id").cast("string").alias("record_id"),
            F.when(revisit, "revisit").otherwise("response").alias("record_type"),
            F.when(revisit, F.col("response").cast("string")).alias("refers_to"), "target", "chunk", "payload_bytes",
            F.when(F.col("chunk") == 0, F.sha1("data")).alias("sha1"),
            F.when(revisit, F.lit(b"")).otherwise(F.substr("data", F.col("chunk") * CHUNK + 1, F.lit(CHUNK))).alias("data"))
    )


def _head(row, date: str) -> bytes:
    """WARC and HTTP headers of a record."""
    digest = base64.b32encode(bytes.fromhex(row.sha1)).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row.payload_bytes}\r\n\r\n"
    held = row.payload_bytes if row.record_type == "response" else 0
    fields = {
        "WARC-Type": row.record_type,
        "WARC-Record-ID": f"<{_NAME}{quote(row.record_id, safe='')}>" if row.record_id is not None else f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if row.target is None else quote(row.target, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Refers-To": None if row.refers_to is None else f"<{_NAME}{quote(row.refers_to, safe='')}>",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if row.refers_to is not None else None,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(http) + held,
    }
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n" + http).encode()


def write_archives(records: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write the chunks of `record_table` to compressed archives below `folder`, one per task.

    Returns the list of archives (`path`, `records`).  A task that is run again
    writes a new file, and only files of tasks that ended well are listed.
    """
    ship_package(records.sparkSession)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, n, member, out = f"{uuid.uuid4().hex}.warc.gz", 0, None, None
        for batch in batches:
            for row in batch.itertuples(index=False):
                out = out or store.open_output_stream(f"{root}/{name}", compression=None)
                if row.chunk == 0:
                    if member:
                        member.write(b"\r\n\r\n")
                        member.close()
                    member = gzip.GzipFile(fileobj=out, mode="wb", compresslevel=3, mtime=0)
                    member.write(_head(row, date))
                    n += 1
                member.write(row.data)
        if member:
            member.write(b"\r\n\r\n")
            member.close()
            out.close()
            yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [n]})

    return written(records.mapInPandas(write, "path string, records long"), "archives")


def _fields(stream) -> dict[str, str]:
    """Header lines up to the blank one."""
    found = {}
    while line := stream.readline().strip():
        name, _, value = line.decode().partition(":")
        found[name.lower()] = value.strip()
    return found


def _chunks(stream, size: int) -> Iterator[tuple]:
    """All records of an archive as chunk rows."""
    def plain(name: str | None) -> str | None:
        return unquote(name[len(_NAME) + 1: -1]) if name and name.startswith(f"<{_NAME}") else None

    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        warc, start = _fields(stream), stream.tell()
        http = _fields(stream)
        left = int(warc["content-length"]) - (stream.tell() - start)
        told, digest, done, chunk = warc["warc-payload-digest"].removeprefix("sha1:"), hashlib.sha1(), 0, 0
        about = (plain(warc["warc-record-id"]), warc["warc-type"], plain(warc.get("warc-refers-to")), warc.get("warc-target-uri"))
        if warc["warc-type"] == "revisit":
            yield *about, 0, True, int(http["content-length"]), told, b""
        while warc["warc-type"] != "revisit" and (left or not chunk):
            data = stream.read(min(size, left))
            if left and not data:
                raise ValueError(f"record {about[0]} is cut short")
            digest.update(data)
            left, done = left - len(data), done + len(data)
            so_far = base64.b32encode(digest.digest()).decode()
            if not left and so_far != told:
                raise ValueError(f"record {about[0]} has another digest than its header says")
            yield *about, chunk, not left, done, so_far, data
            chunk += 1
        stream.read(4)


def read_archives(archives: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Read archives (column `path`) as a table of payload chunks.

    `payload_bytes` and `payload_digest` (SHA-1 in base 32) cover the payload up
    to and with the row's chunk; the row marked `last` has those of the whole
    payload.  Revisits have one row without data and the figures of the payload
    they stand for.
    """
    ship_package(archives.sparkSession)
    columns = [c.split()[0] for c in CHUNKS.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                store, name = fs.FileSystem.from_uri(path)
                rows, held = [], 0
                with store.open_input_stream(name, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for row in _chunks(stream, chunk):
                        rows.append(row)
                        held += len(row[-1]) + 500
                        if held > _HELD:
                            yield pd.DataFrame(rows, columns=columns)
                            rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=columns)

    # A given number of partitions: adaptive execution would put the short list of paths into one task.
    return archives.select("path").repartition(max(archives.count(), 1)).mapInPandas(read, CHUNKS)


def round_trip(pages: DataFrame, id_column: str = "page_id", url: str = "url", payload: str = "html",
               revisit_from: int = 0) -> DataFrame:
    """Archive all pages below the work folder and read the archives back as a chunk table."""
    folder = new_work_path(pages.sparkSession, "warc")
    return read_archives(write_archives(record_table(pages, id_column, url, payload, revisit_from), folder))
