"""Web archives packed in ZIP files: written by tasks, read by byte ranges.

An archive holds WARC records, each compressed on its own, in one stored
member, and an index of their places in another. The reader finds the members
through the ZIP directory (ZIP64 included) and reads single records from where
they lie; nothing is unpacked.

Archives are opened by URI through Arrow's file systems, in whatever store the
session's shared folder is.
"""

from __future__ import annotations

import hashlib
import json
import struct
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infrascope.llm.common import read, stored
from infrascope.session import job_dir

DATA, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
LEAST_SHARED = 100  # bytes from which equal payloads are stored once
ARCHIVE_BYTES = 128 << 20  # size at which a task begins a new archive

PAGES = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


class ArchiveWriter:
    """Writes one ZIP file with a stored WARC member and its index."""

    def __init__(self, uri: str):
        system, path = _open(uri)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        self.out, self.members, self.index = system.open_output_stream(path), [], []
        self._begin(DATA)

    def _begin(self, name: str) -> None:
        self.name, self.start, self.crc, self.size = name.encode(), self.out.tell(), 0, 0
        # Sizes and checksum follow the data (flag 8), in 64 bits as the empty ZIP64 field announces.
        self.out.write(struct.pack("<4s5H3I2H", b"PK\3\4", 45, 8, 0, 0, 33, 0, 0xFFFFFFFF, 0xFFFFFFFF, len(self.name), 20)
                       + self.name + struct.pack("<2H2Q", 1, 16, 0, 0))

    def _write(self, data: bytes) -> None:
        self.out.write(data)
        self.crc, self.size = zlib.crc32(data, self.crc), self.size + len(data)

    def _end(self) -> None:
        self.out.write(struct.pack("<4sI2Q", b"PK\7\10", self.crc, self.size, self.size))
        self.members.append((self.name, self.start, self.crc, self.size))

    def add(self, record: bytes, **about) -> None:
        press = zlib.compressobj(6, zlib.DEFLATED, 31)
        data = press.compress(record) + press.flush()
        self.index.append({**about, "offset": self.size, "length": len(data)})
        self._write(data)

    def close(self) -> None:
        self._end()
        self._begin(INDEX)
        self._write("".join(json.dumps(x) + "\n" for x in self.index).encode())
        self._end()
        begin = self.out.tell()
        for name, start, crc, size in self.members:
            self.out.write(struct.pack("<4s6H3I5H2I", b"PK\1\2", 45, 45, 8, 0, 0, 33, crc, 0xFFFFFFFF, 0xFFFFFFFF, len(name), 28,
                                       0, 0, 0, 0, 0xFFFFFFFF) + name + struct.pack("<2H3Q", 1, 24, size, size, start))
        end, n = self.out.tell(), len(self.members)
        self.out.write(struct.pack("<4sQ2H2I4Q", b"PK\6\6", 44, 45, 45, 0, 0, n, n, end - begin, begin)
                       + struct.pack("<4sIQI", b"PK\6\7", 0, end, 1)
                       + struct.pack("<4s4H2IH", b"PK\5\6", 0, 0, n, n, 0xFFFFFFFF, 0xFFFFFFFF, 0))
        self.out.close()


class ArchiveReader:
    """Random access to the stored members of a ZIP file."""

    def __init__(self, uri: str):
        system, path = _open(uri)
        self.file = system.open_input_file(path)
        self.members = self._directory()

    def _read(self, at: int, size: int) -> bytes:
        return self.file.read_at(size, at)

    def _directory(self) -> dict[str, tuple[int, int]]:
        """Place and size of each stored member's data."""
        total = self.file.size()
        tail = self._read(max(0, total - 65_557), min(total, 65_557))  # the end record and the longest comment
        at = tail.rfind(b"PK\5\6")
        if at < 0:
            raise ValueError("not a ZIP file")
        count, size, begin = struct.unpack("<H2I", tail[at + 10:at + 20])
        locator = tail[at - 20:at] if at >= 20 else b""
        if locator[:4] == b"PK\6\7" and (count == 0xFFFF or 0xFFFFFFFF in (size, begin)):
            count, size, begin = struct.unpack("<3Q", self._read(struct.unpack("<Q", locator[8:16])[0] + 32, 24))
        data, at, out = self._read(begin, size), 0, {}
        for _ in range(count):
            method, = struct.unpack("<H", data[at + 10:at + 12])
            packed, full, n, extra, comment = struct.unpack("<2I3H", data[at + 20:at + 34])
            start, = struct.unpack("<I", data[at + 42:at + 46])
            name, more = data[at + 46:at + 46 + n].decode(), data[at + 46 + n:at + 46 + n + extra]
            while len(more) >= 4:
                kind, length = struct.unpack("<2H", more[:4])
                if kind == 1:  # has only the fields that don't fit, in this order
                    wide = iter(struct.unpack(f"<{length // 8}Q", more[4:4 + length // 8 * 8]))
                    full = next(wide) if full == 0xFFFFFFFF else full
                    packed = next(wide) if packed == 0xFFFFFFFF else packed
                    start = next(wide) if start == 0xFFFFFFFF else start
                more = more[4 + length:]
            if method == 0:
                header = self._read(start, 30)
                out[name] = start + 30 + sum(struct.unpack("<2H", header[26:30])), packed
            at += 46 + n + extra + comment
        return out

    def records(self) -> Iterator[tuple[dict, bytes]]:
        """Index entries with their records, each read from its own range."""
        index, start = self._read(*self.members[INDEX]), self.members[DATA][0]
        for line in index.splitlines():
            entry = json.loads(line)
            yield entry, zlib.decompress(self._read(start + entry["offset"], entry["length"]), 31)


def warc_record(page_id: int, url: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A response record, or a revisit record that leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>",
            "WARC-Target-URI": url, "WARC-Payload-Digest": f"sha256:{digest}", "WARC-Refers-To": refers_to is not None and f"<urn:page:{refers_to}>",
            "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not False)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of a record."""
    def fields(head: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])

    head, rest = record.split(b"\r\n\r\n", 1)
    warc = fields(head)
    http, payload = rest[:int(warc["Content-Length"])].split(b"\r\n\r\n", 1)
    return warc, fields(http), payload


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write the pages to archives in ``folder``; returns their URIs.

    ``pages`` needs ``page_id``, ``url`` and ``html``. Of equal payloads of at
    least 100 bytes, the page with the least id keeps the payload and the others
    refer to it. Null html is an empty payload and line breaks in URLs are left
    out. Rows without ``page_id`` are not archived; of rows that repeat one, all
    are, and those with a kept payload all keep it. Archives of tasks that were
    lost or repeated are not in the result.
    """
    pages = pages.where("page_id is not null").select(
        F.col("page_id").cast("long"), F.regexp_replace(F.coalesce(F.col("url").cast("string"), F.lit("")), r"[\r\n]", "").alias("url"),
        F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8").alias("payload")).withColumn("digest", F.sha2("payload", 256))
    long = F.length("payload") >= LEAST_SHARED
    shared = (pages.where(long).groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
              .where("first < last").select("digest", "first"))
    placed = pages.join(shared, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(F.col("first") < F.col("page_id"), F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, done = None, []
        for b in batches:
            for page_id, url, payload, digest, refers_to in zip(*(b.column(i) for i in range(5))):
                if writer is None:
                    done.append(f"{folder}/{uuid.uuid4().hex}.zip")
                    writer = ArchiveWriter(done[-1])
                page_id, refers_to = page_id.as_py(), refers_to.as_py()
                writer.add(warc_record(page_id, url.as_py(), payload.as_py(), digest.as_py(), refers_to), page_id=page_id)
                if writer.size > ARCHIVE_BYTES:
                    writer.close()
                    writer = None
        if writer:
            writer.close()
        yield pa.RecordBatch.from_arrays([pa.array(done, pa.string())], ["uri"])

    return placed.mapInArrow(write, "uri string")


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of the archives whose URIs are in ``uri``.

    The digest of a response is taken from its payload; a revisit has those of
    the payload it refers to.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds, names = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()], [x.split()[0] for x in PAGES.split(", ")]
        for b in batches:
            for uri in b.column(0).to_pylist():
                rows = []
                for entry, record in ArchiveReader(uri).records():
                    warc, http, payload = parse_record(record)
                    kind, refers = warc["WARC-Type"], warc.get("WARC-Refers-To")
                    digest = hashlib.sha256(payload).hexdigest() if kind == "response" else warc["WARC-Payload-Digest"].split(":")[1]
                    size = len(payload) if kind == "response" else int(http["Content-Length"])
                    rows.append((entry["page_id"], size, digest, kind, refers and int(refers[10:-1])))
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)

    return archives.select("uri").mapInArrow(run, PAGES)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages in the shared folder and read every record back."""
    written = stored(write_archives(read(spark, root, "pages"), job_dir(spark, "archives")), "archive-list")
    # The list is short, but each archive is a task's work.
    return read_archives(written.repartition(max(1, written.count())))
