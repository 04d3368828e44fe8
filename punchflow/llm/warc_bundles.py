"""WARC archives as seekable Zstandard bundles.

Records are grouped into frames that decompress on their own.  A bundle ends with
a skippable frame that holds the compressed and plain size of each frame, so that
any Zstandard tool can read the bundle, and a reader can jump to a frame.  The
index maps each record to its frame and its offset in the frame's plain bytes.

A payload that several records share is stored once: the record with the largest
page_id is the response, and the others revisit it.
"""

from __future__ import annotations

import struct
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchflow.llm.columns import text_of
from punchflow.llm.files import new_folder, new_name, opened

FRAME_BYTES = 1 << 20
LEVEL = 3
#: Numbers of the seekable format: the skippable frame's mark, the footer's mark.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
ENTRY, FOOTER = struct.Struct("<II"), struct.Struct("<IBI")
#: The time of capture where none is known.
UNKNOWN_TIME = "1970-01-01T00:00:00Z"
INDEX = "page_id long, file string, frame long, offset long, length long"
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, time: str = UNKNOWN_TIME) -> bytes:
    """One WARC record; a revisit has the response's HTTP header without the payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if refers_to is None else http
    name = f"urn:page:{'' if page_id is None else page_id}"
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{name}>",
             f"WARC-Date: {time}", f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%') if url else name}",
             f"WARC-Payload-Digest: sha1:{b32encode(sha1(payload).digest()).decode()}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple:
    """The fields of ``RECORD`` from one record's bytes."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")

    def page(name: str) -> int | None:
        number = fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    return (page("WARC-Record-ID"), int(http.rsplit(b": ", 1)[1]), fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            fields["WARC-Type"], page("WARC-Refers-To"), payload)


class BundleWriter:
    """Writes records to one bundle, frame after frame."""

    def __init__(self, out) -> None:
        self.out, self.frames, self.held, self.size = out, [], [], 0
        self.compressor = zstandard.ZstdCompressor(level=LEVEL)

    def add(self, data: bytes) -> tuple[int, int, int]:
        """Adds a record; returns its frame, its offset there and its length."""
        if self.size >= FRAME_BYTES:
            self._flush()
        place = len(self.frames), self.size, len(data)
        self.held.append(data)
        self.size += len(data)
        return place

    def _flush(self) -> None:
        packed = self.compressor.compress(b"".join(self.held))
        self.out.write(packed)
        self.frames.append((len(packed), self.size))
        self.held, self.size = [], 0

    def close(self) -> None:
        """Writes what is held and the seek table."""
        if self.held:
            self._flush()
        table = b"".join(ENTRY.pack(*frame) for frame in self.frames) + FOOTER.pack(len(self.frames), 0, SEEKABLE)
        self.out.write(ENTRY.pack(SKIPPABLE, len(table)) + table)


class BundleReader:
    """Reads single frames of a bundle through its seek table."""

    def __init__(self, file) -> None:
        self.file = file
        size = file.size()
        count, _, mark = FOOTER.unpack(file.read_at(FOOTER.size, size - FOOTER.size))
        if mark != SEEKABLE:
            raise ValueError("the bundle has no seek table")
        table = file.read_at(count * ENTRY.size, size - FOOTER.size - count * ENTRY.size)
        self.starts = [0]
        self.frames = list(ENTRY.iter_unpack(table))
        for packed, _ in self.frames:
            self.starts.append(self.starts[-1] + packed)

    def frame(self, number: int) -> bytes:
        packed, plain = self.frames[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, self.starts[number]), max_output_size=plain)


def revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id, digest, refers_to`` of the pages whose payload a larger page_id holds too."""
    sums = pages.select("page_id", F.sha1(text_of(F.col("html"))).alias("digest"), F.octet_length(text_of(F.col("html"))).alias("size"))
    sums = sums.where(F.col("size") >= least_bytes).select("page_id", "digest")
    first = sums.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    return sums.join(first, "digest").where("page_id < refers_to").distinct()


def write_bundles(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Writes one bundle for each part of the pages; returns the index ``page_id, file, frame, offset, length``.

    Null html is an empty payload.  Pages that repeat a page_id get a record each.
    The index is written to the checkpoint folder, as computing it again would
    write the bundles again.
    """
    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = opened(folder)
        name = new_name(".warc.zst")
        with files.open_output_stream(f"{path}/{name}", compression=None) as out:
            bundle = BundleWriter(out)
            for batch in batches:
                ids = batch.column("page_id").to_pylist()
                places = []
                for at, page_id in enumerate(ids):
                    html = batch.column("html")[at].as_py() or ""
                    places.append(bundle.add(record(page_id, batch.column("url")[at].as_py(), html.encode(),
                                                    batch.column("refers_to")[at].as_py())))
                yield pa.RecordBatch.from_pylist([
                    {"page_id": page_id, "file": name, "frame": frame, "offset": offset, "length": length}
                    for page_id, (frame, offset, length) in zip(ids, places)], schema=schema)
            bundle.close()

    schema = pa.schema([("page_id", pa.int64()), ("file", pa.string()), *((n, pa.int64()) for n in ("frame", "offset", "length"))])
    plain = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.col("html").cast("string").alias("html"), F.sha1(text_of(F.col("html"))).alias("digest"))
    same = revisits(pages, least_bytes)
    joined = plain.join(same, ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to")
    return joined.mapInArrow(written, INDEX).checkpoint()


def read_records(index: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records that index rows name, with the fields of ``RECORD``; each frame is decompressed once.

    Without ``payloads`` that column is null.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = opened(folder)
        at, reader, data = (None, None), None, b""
        names = [part.split()[0] for part in RECORD.split(", ")]
        for batch in batches:
            rows = []
            for name, frame, offset, length in zip(*(column.to_pylist() for column in batch.columns)):
                if at[0] != name:
                    reader = BundleReader(files.open_input_file(f"{path}/{name}"))
                if at != (name, frame):
                    at, data = (name, frame), reader.frame(frame)
                fields = parse_record(data[offset:offset + length])
                rows.append(fields if payloads else (*fields[:-1], None))
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names=names)

    placed = index.select("file", "frame", "offset", "length").repartition("file").sortWithinPartitions("file", "frame", "offset")
    return placed.mapInArrow(read, RECORD)


def archive(pages: DataFrame, least_bytes: int = 0) -> tuple[DataFrame, str]:
    """Writes the pages to a new shared folder; returns the index and the folder."""
    folder = new_folder(pages.sparkSession, "warc")
    return write_bundles(pages, folder, least_bytes), folder
