"""Web archives (WARC) written, normalised and read by Spark tasks.

``write_archives`` writes each partition's pages as one archive, compressed as a single
gzip stream, the way many crawlers leave them.  Such a file can only be read from its
start.  ``normalise_archives`` inflates each stream once, rewrites every record as a gzip
member of its own and writes the members' offsets to an index beside the archive, so
that ``read_records`` can jump to any record.

Files get new names on every attempt, and only files named in the returned tables count,
so a task that runs twice does no harm.  Nothing is deleted.  Records are streamed; only
the payload at hand is held in memory.
"""

from __future__ import annotations

import base64
import gzip
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlake.llm.frames import materialize

#: Payloads from this size on are stored once; smaller ones are not worth a reference.
SHARED_BYTES = 1000
LEVEL = 3
PIECE = 1 << 20
#: Compressed size from which on an archive takes no more records.
ARCHIVE_BYTES = 1 << 30
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def plan_records(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """One record per row: page_id, url, payload, digest, and refers_to for repeated payloads.

    Of equal payloads of ``SHARED_BYTES`` or more, the page with the largest id holds the
    payload and the others refer to it.  A null html is an empty payload.  Rows that repeat the largest
    id hold the payload again.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), payload.alias("payload"), F.sha1(payload).alias("digest"))
    shared = (
        rows.where(F.length("payload") >= SHARED_BYTES)
        .groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    refers = F.when(F.col("page_id").isNull() | (F.col("holder") != F.col("page_id")), F.col("holder"))
    return rows.join(shared, "digest", "left").select("page_id", "url", "payload", "digest", refers.alias("refers_to"))


def write_archives(
    records: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", archive_bytes: int = ARCHIVE_BYTES
) -> DataFrame:
    """Write the archives of each partition under ``folder``; returns their paths, in as many partitions.

    A new archive begins where one has reached ``ARCHIVE_BYTES``.  ``date`` is the crawl's
    time.  Without rows nothing is written.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        paths, out = [], None
        for batch in batches:
            for i in range(batch.num_rows):
                if out is None:
                    paths.append(f"{root}/{uuid.uuid4().hex}.warc.gz")
                    out, pack = store.open_output_stream(paths[-1], compression=None), zlib.compressobj(LEVEL, wbits=31)
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                for part in _record(row, date):
                    out.write(pack.compress(part))
                if out.tell() >= archive_bytes:
                    out.write(pack.flush())
                    out.close()
                    out = None
        if out is not None:
            out.write(pack.flush())
            out.close()
        yield pa.record_batch([pa.array(paths, pa.string())], ["path"])

    return materialize(records.mapInArrow(write, "path string"))


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives with one gzip member per record; returns path, index (its path) and records.

    ``archives`` names gzipped archives, of one member or many, in its column ``path``; a
    task rewrites those of one partition.
    An index line holds a record's offset, its compressed length and its id.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        for batch in batches:
            for source in batch.column("path").to_pylist():
                path = f"{root}/{uuid.uuid4().hex}.warc.gz"
                with (
                    store.open_input_stream(source, compression=None) as raw,
                    gzip.GzipFile(fileobj=raw) as stream,
                    store.open_output_stream(path, compression=None) as out,
                    store.open_output_stream(path + ".index", compression=None) as index,
                ):
                    offset, count = 0, 0
                    while head := _head(stream):
                        text, fields = head
                        pack = zlib.compressobj(LEVEL, wbits=31)
                        left = int(fields["content-length"]) + 4  # and the empty lines after the record
                        out.write(pack.compress(text))
                        while left and (part := stream.read(min(left, PIECE))):
                            out.write(pack.compress(part))
                            left -= len(part)
                        if left:
                            raise ValueError(f"{source} ends within a record")
                        out.write(pack.flush())
                        end = out.tell()
                        index.write(f"{offset} {end - offset} {fields['warc-record-id']}\n".encode())
                        offset, count = end, count + 1
                yield pa.record_batch([pa.array([path]), pa.array([path + ".index"]), pa.array([count])], ["path", "index", "records"])

    return materialize(archives.mapInArrow(rewrite, "path string, index string, records bigint"))


def read_records(archives: DataFrame, folder: str) -> DataFrame:
    """Every record of normalised archives: page_id, record_type, url, refers_to, payload, payload_bytes, payload_digest.

    A revisit has no payload; its size and digest (hex SHA-1) are those of the payload it refers to.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = _store(folder)
        for batch in batches:
            for path, index in zip(batch.column("path").to_pylist(), batch.column("index").to_pylist()):
                with store.open_input_stream(index, compression=None) as lines:
                    places = [tuple(map(int, line.split(b" ", 2)[:2])) for line in lines.read().splitlines()]
                rows, size = [], 0
                with store.open_input_file(path) as file:
                    for offset, length in places:
                        rows.append(_parse(gzip.decompress(file.read_at(length, offset))))
                        size += len(rows[-1]["payload"] or b"")
                        if size > 8 * PIECE:
                            yield pa.RecordBatch.from_pylist(rows, RECORD)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, RECORD)

    kind = "page_id bigint, record_type string, url string, refers_to bigint, payload binary, payload_bytes bigint, payload_digest string"
    return archives.mapInArrow(read, kind)


RECORD = pa.schema([
    ("page_id", pa.int64()), ("record_type", pa.string()), ("url", pa.string()), ("refers_to", pa.int64()),
    ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
])


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    return store, root


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _record(row: dict, date: str) -> Iterator[bytes]:
    """A record with its HTTP head; a revisit ends after it."""
    payload, revisit = row["payload"], row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _name(row["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": row["url"] and re.sub(r"\s", "%20", row["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": REVISIT if revisit else None,
        "WARC-Refers-To": _name(row["refers_to"]) if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + (0 if revisit else len(payload)),
    }
    lines = [f"{name}: {value}\r\n" for name, value in head.items() if value is not None]
    yield "".join(["WARC/1.1\r\n", *lines, "\r\n"]).encode()
    yield http
    yield b"\r\n\r\n" if revisit else payload + b"\r\n\r\n"


def _fields(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _head(stream) -> tuple[bytes, dict[str, str]] | None:
    """The next record's head as it stands, and its fields; None at the end."""
    lines = [stream.readline()]
    if not lines[0]:
        return None
    while lines[-1].strip():
        lines.append(stream.readline())
    return b"".join(lines), _fields(lines[1:-1])


def _parse(record: bytes) -> dict:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = _fields(head.split(b"\r\n")[1:])
    http, _, payload = block[: int(fields["content-length"])].partition(b"\r\n\r\n")
    number = lambda name: int(digits[0]) if (digits := re.findall(r"-?\d+", fields.get(name, ""))) else None
    revisit = fields["warc-type"] == "revisit"
    return {
        "page_id": number("warc-record-id"),
        "record_type": fields["warc-type"],
        "url": fields.get("warc-target-uri"),
        "refers_to": number("warc-refers-to"),
        "payload": None if revisit else payload,
        "payload_bytes": int(_fields(http.split(b"\r\n")[1:])["content-length"]),
        "payload_digest": base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex(),
    }
