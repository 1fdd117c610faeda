"""WARC archives compressed with Zstandard and a shared dictionary.

An archive begins with a skippable frame that holds the dictionary; every record after it is one frame, so a reader
can take records one by one. A page whose payload another page repeats is written once in full; the others are short
revisit records that refer to it. The reader checks headers and lengths and fails on a damaged archive.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.llm.files import new_file, open_to_read, open_to_write
from cabstar.llm.stored import stored, table
from cabstar.session import new_run_dir

DICTIONARY_FRAME = 0x184D2A5D
FRAME = 0xFD2FB528
#: Payloads below this size are always written in full.
LEAST_SHARED_BYTES = 1000
#: Pages and characters of each that the dictionary is fitted on at most.
DICTIONARY_PAGES = 400
DICTIONARY_PAGE_CHARS = 8000
DICTIONARY_BYTES = 1 << 16
READ_BYTES = 4 << 20


def fit_dictionary(pages: DataFrame) -> bytes:
    """A compression dictionary from a bounded sample of pages; empty if there are too few to learn from."""
    chosen = pages.where("html != ''").select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(DICTIONARY_PAGES)
    sample = pages.join(F.broadcast(chosen), "page_id").select(F.substring("html", 1, DICTIONARY_PAGE_CHARS))
    samples = [r[0].encode() for r in sample.collect()]
    if len(samples) < 10:
        return b""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=200, d=8).as_bytes()
    except zstandard.ZstdError:  # samples with nothing in common
        return b""


def record(page_id: int, url: str | None, payload: bytes, digest: str, size: int, refers_to: int | None, date: str) -> bytes:
    """One WARC record. ``payload`` is left out of a revisit, whose headers still tell its size and digest."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size
    block = http if refers_to is not None else http + payload
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        headers.append("WARC-Target-URI: " + "".join(f"%{ord(c):02X}" if c <= " " else c for c in url))
    if refers_to is not None:
        headers.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        headers.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers (lower-case names) and block of one record; ValueError if it is not whole."""
    head, found, rest = data.partition(b"\r\n\r\n")
    lines = head.decode().split("\r\n")
    if not found or not lines[0].startswith("WARC/"):
        raise ValueError("not a WARC record")
    headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
    size = int(headers.get("content-length", -1))
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"record {headers.get('warc-record-id')}: Content-Length {size} does not fit its {len(rest)} bytes")
    return headers, rest[:size]


def _frame_size(data: memoryview) -> int | None:
    """Bytes of the frame at the start of ``data``, or None if it goes on beyond the end."""
    if len(data) < 8:
        return None
    magic, size = struct.unpack_from("<II", data)
    if magic & 0xFFFFFFF0 == 0x184D2A50:
        return 8 + size if len(data) >= 8 + size else None
    if magic != FRAME:
        raise ValueError("not a Zstandard frame")
    mark = data[4]
    single = mark >> 5 & 1
    at = 5 + (not single) + (0, 1, 2, 4)[mark & 3] + ((single, 2, 4, 8)[mark >> 6])
    last = False
    while not last:
        if len(data) < at + 3:
            return None
        block = int.from_bytes(data[at : at + 3], "little")
        last, kind, size = bool(block & 1), block >> 1 & 3, block >> 3
        at += 3 + (1 if kind == 1 else size)
    at += 4 * (mark >> 2 & 1)
    return at if len(data) >= at else None


def frames(file: pa.NativeFile) -> Iterator[bytes]:
    """The frames of an archive, read in pieces; ValueError if the last one is cut off."""
    kept = b""
    while piece := file.read(READ_BYTES):
        kept += piece
        view, at = memoryview(kept), 0
        while (size := _frame_size(view[at:])) is not None:
            yield kept[at : at + size]
            at += size
        kept = kept[at:]
    if kept:
        raise ValueError("the archive ends within a frame")


def read_records(file: pa.NativeFile) -> Iterator[tuple[dict[str, str], bytes]]:
    """All records of an archive, with the dictionary of its leading frame, if it has one."""
    unpack = zstandard.ZstdDecompressor()
    for i, frame in enumerate(frames(file)):
        if int.from_bytes(frame[:4], "little") != FRAME:
            if i == 0 and int.from_bytes(frame[:4], "little") == DICTIONARY_FRAME:
                content = frame[8:]
                if int.from_bytes(content[:4], "little") == FRAME:  # the dictionary may itself be compressed
                    content = unpack.decompressobj().decompress(content)
                unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
            continue
        yield parse_record(unpack.decompressobj().decompress(frame))  # a frame need not state its content size


def _write(folder: str, dictionary: bytes, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        path, file, records = new_file(folder, ".warc.zst"), None, 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "digest", "size", "refers_to")), strict=True):
                if file is None:
                    file = open_to_write(path)
                    if dictionary:
                        file.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                page_id, url, html, digest, size, refers_to = row
                file.write(pack.compress(record(page_id, url, html.encode(), digest, size, refers_to, date)))
                records += 1
        if file is not None:
            file.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})

    return write


def write_archives(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write every page to an archive in the shared work folder; returns ``path`` and ``records`` of each archive.

    ``pages`` needs ``page_id`` (BIGINT, not null), ``url`` and ``html``; other columns are ignored. A null page is empty.
    Of equal payloads of at least ``LEAST_SHARED_BYTES``, that of the largest id is a response, the others revisit it.
    """
    html = F.coalesce("html", F.lit(""))
    full = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("digest"), F.octet_length(html).cast("long").alias("size"))
    shared = (
        full.where(F.col("size") >= LEAST_SHARED_BYTES)
        .groupBy("digest")
        .agg(F.max("page_id").alias("response"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("digest", "response")
    )
    refers = F.when(F.col("response") != F.col("page_id"), F.col("response")).alias("refers_to")
    rows = full.join(shared, "digest", "left").select(
        "page_id", "url", F.when(refers.isNull(), F.col("html")).otherwise("").alias("html"), "digest", "size", refers
    )
    write = _write(new_run_dir(pages.sparkSession, "warc"), fit_dictionary(pages), date)
    return stored(rows.mapInArrow(write, "path string, records long"), "warc")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def row(headers: dict[str, str], block: bytes) -> dict:
        http, _, payload = block.partition(b"\r\n\r\n")
        size = next(int(line[15:]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
        digest = base64.b32decode(headers["warc-payload-digest"].removeprefix("sha1:")).hex()
        kind = headers["warc-type"]
        if kind == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
            raise ValueError(f"record {headers['warc-record-id']}: the payload does not fit its length and digest")
        refers_to = headers.get("warc-refers-to")
        return {
            "page_id": int(headers["warc-record-id"][10:-1]),
            "url": headers.get("warc-target-uri"),
            "record_type": kind,
            "refers_to": int(refers_to[10:-1]) if refers_to else None,
            "payload_bytes": size,
            "payload_digest": digest,
            "payload": payload if kind == "response" else None,
        }

    for batch in batches:
        for path, records in zip(batch.column("path").to_pylist(), batch.column("records").to_pylist(), strict=True):
            rows, held, seen = [], 0, 0
            with open_to_read(path) as file:
                for headers, block in read_records(file):
                    rows.append(row(headers, block))
                    held, seen = held + len(block), seen + 1
                    if held > READ_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=ROW)
                        rows, held = [], 0
            if seen != records:
                raise ValueError(f"{path} holds {seen} records instead of {records}")
            yield pa.RecordBatch.from_pylist(rows, schema=ROW)


ROW = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload", pa.binary()),
    ]
)


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the archives that ``write_archives`` returned; a revisit has no ``payload`` of its own."""
    spread = archives.repartition(max(1, archives.sparkSession.sparkContext.defaultParallelism * 2), "path")
    return spread.mapInArrow(
        _read,
        "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary",
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back, and list their records."""
    return read_archives(write_archives(table(spark, folder, "pages"))).drop("payload", "url")
