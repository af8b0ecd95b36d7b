"""WARC archives: writing them, making their records independently readable, and reading them by offset.

Archives often arrive as one gzip stream per file, in which no record can be
reached without inflating all before it.  ``normalise`` inflates each such file
once, as a stream, writes every record as a gzip member of its own and puts the
members' offsets into an index file beside it.  ``read_records`` then fetches
records by offset, many tasks to a file.

Files are written through ``pyarrow.fs``, so the folder can be on any store that
it knows and all executors share.  Each attempt of a task writes files with new
names, and only the files of the tables returned here count, so a repeated task
does no harm.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.session import scratch_path

PAGE = "urn:page:"
SHORTEST_REVISIT = 1000
BLOCK = 1 << 20


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))


def record(page_id, url: str | None, payload: bytes, original, captured: str) -> bytes:
    """A response record of a page, or with an ``original`` a revisit record, which has the HTTP headers only."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = original is not None
    block = http if revisit else http + payload
    url = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    lines = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{PAGE}{'' if page_id is None else page_id}>", f"WARC-Date: {captured}",
        *([f"WARC-Target-URI: {url}"] if url else []), f"WARC-Payload-Digest: sha1:{digest}",
        *([f"WARC-Refers-To: <{PAGE}{original}>",
           "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"] if revisit else []),
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def headers(stream) -> tuple[bytes, dict[str, str]]:
    """Header lines of the next record or HTTP message, as they are and by lower-case name; none at the end."""
    raw = []
    while (line := stream.readline()) not in (b"\r\n", b"\n"):
        if not line:
            if raw:
                raise ValueError("the archive ends inside a header")
            return b"", {}
        raw.append(line)
    fields = (x.decode("utf-8", "replace").partition(":") for x in raw[1:])
    return b"".join([*raw, line]), {name.strip().lower(): value.strip() for name, _, value in fields}


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", captured: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write each partition of ``pages`` as one archive that is a single gzip stream; returns their ``path``.

    Of pages with equal payloads of ``SHORTEST_REVISIT`` bytes or more, that with
    the largest id is a response and the others revisit it.  Shorter payloads and
    pages without an id are always responses.  A null page is an empty payload.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
                        F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.when(F.octet_length("html") >= SHORTEST_REVISIT, F.sha1(F.col("html").cast("binary"))))
    originals = (rows.where("digest is not null").groupBy("digest")
                 .agg(F.max("id").alias("original"), F.min("id").alias("other"))
                 .where("other < original").select("digest", "original"))
    rows = rows.join(originals, "digest", "left").select(
        "id", "url", "html", F.when(F.col("id") < F.col("original"), F.col("original")).alias("original"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(f"{folder}/{uuid.uuid4().hex}.warc.gz")
        store.create_dir(path.rpartition("/")[0])
        with store.open_output_stream(path, compression=None) as file, gzip.GzipFile(fileobj=file, mode="wb", mtime=0) as out:
            for batch in batches:
                for page_id, url, html, original in zip(*(c.to_pylist() for c in batch.columns)):
                    out.write(record(page_id, url, html.encode("utf-8"), original, captured))
        yield pa.record_batch([pa.array([path])], names=["path"])

    return rows.mapInArrow(run, "path string").select(F.lit(folder).alias("folder"), F.element_at(
        F.split("path", "/"), -1).alias("name")).checkpoint()


def split_members(source, target, index) -> int:
    """Copy the records of an open archive to gzip members of their own, their offsets to ``index``; counts them."""
    count, start = 0, 0
    while True:
        raw, fields = headers(source)
        if not raw:
            return count
        if not raw.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {raw[:40]!r}")
        left = int(fields["content-length"])
        with gzip.GzipFile(fileobj=target, mode="wb", mtime=0) as out:
            out.write(raw)
            left += 4  # the two line ends behind each record
            while left:
                if not (block := source.read(min(left, BLOCK))):
                    raise ValueError("the archive ends inside a record")
                out.write(block)
                left -= len(block)
        index.write(f"{start} {target.tell() - start} {fields.get('warc-record-id', '-')}\n".encode())
        start = target.tell()
        count += 1


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives record by record into ``folder``; returns ``(folder, name, records)`` of the new files.

    Beside each file lies ``<name>.idx``, with a line for each record: its
    member's offset and length and the record's id.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for origin, old in zip(*(c.to_pylist() for c in batch.columns)):
                name = f"{uuid.uuid4().hex}.warc.gz"
                store, path = _store(f"{folder}/{name}")
                store.create_dir(path.rpartition("/")[0])
                old_store, old_path = _store(f"{origin}/{old}")
                with old_store.open_input_stream(old_path, compression=None) as packed, \
                        io.BufferedReader(gzip.GzipFile(fileobj=packed), BLOCK) as source, \
                        store.open_output_stream(path, compression=None) as target, \
                        store.open_output_stream(path + ".idx", compression=None) as index:
                    count = split_members(source, target, index)
                yield pa.record_batch([pa.array([folder]), pa.array([name]), pa.array([count])],
                                      names=["folder", "name", "records"])

    return archives.select("folder", "name").mapInArrow(
        run, "folder string, name string, records bigint").checkpoint()


def read_records(archives: DataFrame, per_task: int = 5000) -> DataFrame:
    """Read normalised archives through their indexes, ``per_task`` records at a time.

    Returns ``(record_id, record_type, refers_to, url, payload_bytes, payload_digest, payload)``;
    the size and digest of a revisit are those of the payload that it leaves out.
    The digest is hexadecimal, and that of a response is checked.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for folder, name, first in zip(*(c.to_pylist() for c in batch.columns)):
                store, path = _store(f"{folder}/{name}")
                with store.open_input_stream(path + ".idx", compression=None) as file:
                    lines = io.BufferedReader(file)
                    places = [line.split(b" ", 2)[:2] for k, line in enumerate(lines) if first <= k < first + per_task]
                with store.open_input_file(path) as file:
                    rows, size = [], 0
                    for offset, length in places:
                        file.seek(int(offset))
                        rows.append(_parsed(gzip.decompress(file.read(int(length)))))
                        size += len(rows[-1]["payload"] or b"")
                        if size > 8 * BLOCK:
                            yield pa.RecordBatch.from_pylist(rows, SCHEMA)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, SCHEMA)

    shares = archives.where("records > 0").select("folder", "name", F.explode(F.sequence(
        F.lit(0).cast("bigint"), F.col("records") - 1, F.lit(per_task).cast("bigint"))).alias("first"))
    tasks = max(1, shares.count())  # a stated number, as so few rows would otherwise be put into one task
    return shares.repartition(tasks, "name", "first").mapInArrow(
        run, "record_id string, record_type string, refers_to string, url string, payload_bytes bigint, "
             "payload_digest string, payload binary")


SCHEMA = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                    ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                    ("payload", pa.binary())])


def _parsed(raw: bytes) -> dict:
    stream = io.BytesIO(raw)
    _, fields = headers(stream)
    _, http = headers(stream)
    response = fields["warc-type"] == "response"
    size = int(http["content-length"])
    payload = stream.read(size) if response else None
    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:"))
    if response and hashlib.sha1(payload).digest() != digest:
        raise ValueError(f"the payload of {fields['warc-record-id']} does not have its digest")
    strip = lambda name: fields[name].strip("<>") if name in fields else None
    return {"record_id": strip("warc-record-id"), "record_type": fields["warc-type"], "refers_to": strip("warc-refers-to"),
            "url": fields.get("warc-target-uri"), "payload_bytes": size, "payload_digest": digest.hex(), "payload": payload}


def archived_pages(spark, base_dir: str) -> DataFrame:
    """Archive all pages, normalise the archives and list what they hold."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet")
    folder = scratch_path(spark, "archives")
    archives = normalise(write_archives(pages, f"{folder}/streams"), f"{folder}/records")
    kind = pages.schema["page_id"].dataType
    number = lambda c: F.nullif(F.substring(c, len(PAGE) + 1, 1 << 20), F.lit("")).cast(kind)
    return read_records(archives).select(
        number(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number(F.col("refers_to")).alias("refers_to"))
