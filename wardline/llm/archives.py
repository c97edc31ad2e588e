"""Web archives in seekable Zstandard bundles.

A bundle holds WARC records in independent compressed frames and ends with a
seek table (a skippable frame listing the frames' sizes), so one record is read
by decompressing one frame.  The index maps each record to its frame and its
offset there.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.session import materialize, run_dir, ship_package

SKIPPABLE_FRAME, SEEK_TABLE_END = 0x184D2A5E, 0x8F92EAB1
FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 64 << 20
URL_CHARACTERS = "".join(map(chr, range(33, 127)))  # all others are escaped, so that a URL can't break its header line
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = "page_id long, bundle string, frame int, frame_start long, frame_size long, record_start long, record_size long"
_RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit names the record with the payload instead of repeating it."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _name(page_id), "WARC-Date": date}
    if url is not None:
        head["WARC-Target-URI"] = quote(url, safe=URL_CHARACTERS)
    if refers_to is None:
        block += payload
    else:
        head |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": _name(refers_to)}
    head |= {"WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    return "WARC/1.1\r\n".encode() + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if line)


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC fields, HTTP fields and body of each record."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at) + 4
        fields = _fields(data[at : end - 4])
        block = data[end : end + int(fields["Content-Length"])]
        http, _, body = block.partition(b"\r\n\r\n")
        yield fields, _fields(http), body
        at = end + len(block) + 4


def seek_table(sizes: list[tuple[int, int]]) -> bytes:
    """The footer: (compressed, decompressed) size of each frame, their number and the closing mark."""
    body = b"".join(struct.pack("<II", *s) for s in sizes) + struct.pack("<IBI", len(sizes), 0, SEEK_TABLE_END)
    return struct.pack("<II", SKIPPABLE_FRAME, len(body)) + body


def read_seek_table(footer: bytes) -> list[tuple[int, int]]:
    """Frame sizes from the last bytes of a bundle."""
    count, _, mark = struct.unpack("<IBI", footer[-9:])
    if mark != SEEK_TABLE_END:
        raise ValueError("no seek table")
    return list(struct.iter_unpack("<II", footer[-9 - 8 * count : -9]))


def _open(path: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(path)


def _written(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    """Write bundles and give the index of their records.

    Every attempt of a task writes files of its own name; only those of the
    attempt whose index counts are ever read.
    """
    import zstandard

    compressor = zstandard.ZstdCompressor(level=3)
    out = path = None
    sizes, frame, waiting = [], bytearray(), []
    schema = pa.schema([("page_id", pa.int64()), ("bundle", pa.string()), ("frame", pa.int32()), *[(n, pa.int64()) for n in ("frame_start", "frame_size", "record_start", "record_size")]])

    def flush() -> pa.RecordBatch:
        start, packed = sum(s[0] for s in sizes), compressor.compress(bytes(frame))
        out.write(packed)
        rows = [(page, path, len(sizes), start, len(packed), at, size) for page, at, size in waiting]
        sizes.append((len(packed), len(frame)))
        frame.clear()
        waiting.clear()
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)

    def close() -> None:
        out.write(seek_table(sizes))
        out.close()
        sizes.clear()

    for batch in batches:
        for i in range(batch.num_rows):
            page_id, url, html, refers_to = (c[i].as_py() for c in batch.columns)
            if out is None:
                path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
                system, local = _open(path)
                out = system.open_output_stream(local, compression=None)
            data = record(page_id, url, html or b"", refers_to, date)
            waiting.append((page_id, len(frame), len(data)))
            frame += data
            if len(frame) >= FRAME_BYTES:
                yield flush()
                if sum(s[0] for s in sizes) >= BUNDLE_BYTES:
                    close()
                    out = None
    if out is not None:
        if frame:
            yield flush()
        close()


def write_archives(pages: DataFrame, folder: str | None = None, min_revisit_bytes: int = 1000, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one WARC record per page into bundles under ``folder``; returns the index of records.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the
    one with the largest page_id is written as a response and the others as
    revisits of it.  A null html is an empty payload; pages without page_id are
    always responses.  ``folder`` is one that executors share; by default a new
    one under the work folder.
    """
    from pyarrow import fs

    spark = pages.sparkSession
    ship_package(spark)
    folder = folder or run_dir(spark, "archives")
    system, local = _open(folder)
    if isinstance(system, fs.LocalFileSystem):
        system.create_dir(local)
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select(F.col("page_id").cast("long"), "url", payload.alias("html"))
    pages = pages.withColumn("__digest", F.when(F.octet_length("html") >= min_revisit_bytes, F.unhex(F.sha1("html"))))
    firsts = pages.filter("__digest is not null and page_id is not null").groupBy("__digest").agg(F.max("page_id").alias("__first"), F.count("*").alias("__n"))
    records = pages.join(firsts.filter("__n > 1").drop("__n"), "__digest", "left")
    refers_to = F.when(F.col("__first") != F.col("page_id"), F.col("__first"))
    index = records.select("page_id", "url", "html", refers_to.alias("refers_to")).mapInArrow(lambda it: _written(it, folder, date), _INDEX)
    return materialize(index, "archive-index")


def _read(batches: Iterator[pa.RecordBatch], payloads: bool) -> Iterator[pa.RecordBatch]:
    import zstandard

    for batch in batches:
        for bundle, start, size in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            system, local = _open(bundle)
            with system.open_input_file(local) as f:
                f.seek(start)
                data = zstandard.ZstdDecompressor().decompress(f.read(size))
            rows = []
            for fields, http, body in parse_records(data):
                new = fields["WARC-Type"] == "response"
                digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                if new and hashlib.sha1(body).hexdigest() != digest:
                    raise ValueError(f"damaged record {fields['WARC-Record-ID']} in {bundle}")
                rows.append((_page(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), int(http["Content-Length"]), digest, fields["WARC-Type"], _page(fields.get("WARC-Refers-To")), body if new and payloads else None))
            types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
            names = [c.split()[0] for c in _RECORD.split(", ")]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)


def read_archives(index: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the records of an index back, frame by frame; every response is checked against its digest.

    ``payload`` is null for revisits, and for all records unless ``payloads``.
    """
    ship_package(index.sparkSession)
    frames = index.select("bundle", "frame_start", "frame_size").distinct()
    return frames.mapInArrow(lambda it: _read(it, payloads), _RECORD)


def read_record(index_row) -> tuple[dict[str, str], bytes]:
    """One record by its index row: WARC fields and body, from a single frame."""
    import zstandard

    system, local = _open(index_row.bundle)
    with system.open_input_file(local) as f:
        f.seek(index_row.frame_start)
        data = zstandard.ZstdDecompressor().decompress(f.read(index_row.frame_size))
    fields, _, body = next(parse_records(data[index_row.record_start : index_row.record_start + index_row.record_size]))
    return fields, body
