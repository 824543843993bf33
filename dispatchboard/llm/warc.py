"""Write web pages to WARC archives and store each equal payload once.

Pages are first written as they were fetched, one ``response`` record each. Only
the headers are then shuffled by payload digest: of equal payloads, one record
stays a response and the others become ``revisit`` records that refer to it.
Every archive is rewritten with fresh headers by those decisions, payloads
moving from file to file without a shuffle. A record keeps the id of its first
writing, so other tools can follow a revisit to its response. Archives have a bounded size, so their
number sets that of the tasks: the rows dealt out are far smaller than the work.

Archives are gzip files with a member for each record, in the shared folder. A
task names its files anew on every attempt and reports them when it ends, so
files of lost or repeated attempts are never read. A missing payload is empty.
"""

from __future__ import annotations

import gzip
import re
import uuid
from base64 import b32decode, b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha1

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchboard.llm.storage import stored
from dispatchboard.session import new_run_folder

FILE_BYTES = 1 << 26
FILE_RECORDS = 20_000
_INDEX = "file string, position long, page_id long, payload_digest string, payload_bytes long, record_id string"
_RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary, record_id string, refers_to_record string"


def _open(path: str, mode: str):
    system, inner = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
    if mode == "r":
        return system.open_input_stream(inner, compression=None)
    system.create_dir(inner.rpartition("/")[0], recursive=True)
    return system.open_output_stream(inner, compression=None)


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}:{uuid.uuid4().hex}>"


def _page(name: str | None) -> int | None:
    number = name.split(":")[2] if name else ""
    return int(number) if number else None


def record(kind: str, name: str, url: str | None, payload: bytes, digest: str, size: int, refers_to: str | None = None) -> bytes:
    """One record: its WARC header, the HTTP header and, for a response, the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + payload if kind == "response" else http
    lines = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: {name}",
        f"WARC-Date: {datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}",
        f"WARC-Payload-Digest: sha1:{b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\r\n]", "", url))
    if kind == "revisit":
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {refers_to}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _header(stream) -> dict[str, str]:
    fields = {}
    while line := stream.readline().strip():
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def read_records(path: str) -> Iterator[tuple]:
    """Records of an archive in order, with the columns of ``read_archives``."""
    with _open(path, "r") as raw, gzip.GzipFile(fileobj=raw) as stream:
        while fields := _header(stream):
            http_start = stream.tell()
            size = int(_header(stream)["content-length"])
            payload = stream.read(int(fields["content-length"]) - (stream.tell() - http_start))
            stream.read(4)
            digest = b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
            if fields["warc-type"] == "response" and (len(payload), sha1(payload).hexdigest()) != (size, digest):
                raise ValueError(f"damaged record {fields['warc-record-id']} in {path}")
            name, refers_to = fields["warc-record-id"], fields.get("warc-refers-to")
            yield _page(name), size, digest, fields["warc-type"], _page(refers_to), fields.get("warc-target-uri"), payload, name, refers_to


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


_INDEX_ARROW = pa.schema([("file", pa.string()), ("position", pa.int64()), ("page_id", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("record_id", pa.string())])
_RECORD_ARROW = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("record_id", pa.string()), ("refers_to_record", pa.string())])


def write_pages(pages: DataFrame, folder: str, level: int = 4) -> DataFrame:
    """Write ``page_id``, ``url`` and ``payload`` rows; returns an index of the records."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, index, held = None, [], 0
        for batch in batches:
            for page_id, url, payload in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if out is None:
                    path, position = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
                    out = _open(path, "w")
                payload = payload or b""
                name, digest = _name(page_id), sha1(payload).hexdigest()
                out.write(gzip.compress(record("response", name, url, payload, digest, len(payload)), level))
                index.append((path, position, page_id, digest, len(payload), name))
                position, held = position + 1, held + len(payload)
                if held > FILE_BYTES or position >= FILE_RECORDS:
                    out.close()
                    yield _batch(index, _INDEX_ARROW)
                    out, index, held = None, [], 0
        if out:
            out.close()
        yield _batch(index, _INDEX_ARROW)

    return pages.select("page_id", "url", "payload").mapInArrow(write, _INDEX)


def resolve_revisits(index: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """The index with ``revisit`` and ``refers_to``, the id of the record that stays.

    Among equal payloads of at least ``least_bytes``, the record with the
    largest page id is the response; of several with that id, the last one.
    """
    own = F.struct("page_id", "file", "position", "record_id")
    kept = index.filter(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest").agg(F.max(own).alias("kept"), F.count("*").alias("n")).filter("n > 1").drop("n")
    revisit = F.col("kept").isNotNull() & (F.col("kept") != own)
    return index.join(kept, "payload_digest", "left").select("file", "position", revisit.alias("revisit"), F.col("kept.record_id").alias("refers_to"))


def rewrite_archives(decisions: DataFrame, folder: str, level: int = 4) -> DataFrame:
    """Copy each archive with revisits in place of repeated payloads; returns the files."""

    def rewrite(table: pa.Table) -> pa.Table:
        decided = {position: (revisit, name) for position, revisit, name in zip(*(table.column(c).to_pylist() for c in ("position", "revisit", "refers_to")), strict=True)}
        path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        with _open(path, "w") as out:
            for position, (_, size, digest, _, _, url, payload, name, _) in enumerate(read_records(table.column("file")[0].as_py())):
                revisit, refers_to = decided[position]
                out.write(gzip.compress(record("revisit" if revisit else "response", name, url, payload, digest, size, refers_to), level))
        return pa.table({"file": [path]})

    return decisions.groupBy("file").applyInArrow(rewrite, "file string")


def read_archives(files: DataFrame) -> DataFrame:
    """Every record of the archives named in ``file``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, held = [], 0
                for row in read_records(path):
                    rows.append(row)
                    held += len(row[6])
                    if held > 1 << 24:
                        yield _batch(rows, _RECORD_ARROW)
                        rows, held = [], 0
                yield _batch(rows, _RECORD_ARROW)

    return files.select("file").repartition(max(1, files.count())).mapInArrow(read, _RECORD)


def archive_pages(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Archive pages with each payload stored once; returns the new archives' files."""
    folder = new_run_folder(pages.sparkSession, "archives")
    index = stored(write_pages(pages, f"{folder}/fetched"), "archive-index")
    tasks = max(1, 2 * index.select("file").distinct().count())
    decisions = resolve_revisits(index, least_bytes).repartition(tasks, "file")
    return stored(rewrite_archives(decisions, f"{folder}/resolved"), "archive-files")
