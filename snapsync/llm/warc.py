"""Web pages as WARC records inside ZIP archives, written and read back by Spark tasks.

An archive is a ZIP file whose members are stored, not compressed: ``archive/data.warc.gz`` holds the
records, each its own gzip member, and ``indexes/index.cdx`` names offset and length of each record.
A reader finds the members through the ZIP's central directory (with its ZIP64 extension, since
archives may pass 4 GB), reads the index and then fetches records by byte range: nothing is extracted.

Records with equal payloads are written once; the others are revisits that refer to that record.
Tasks write under names of their own attempt, and only archives named by finished tasks are read, so
a repeated task leaves no double records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_root

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
_ID = "urn:page:"


# -- one record ---------------------------------------------------------------------------------

def record_bytes(page_id: int, url: str, payload: bytes, digest: bytes, refers_to: int | None) -> bytes:
    """One WARC/1.1 record as a gzip member; a revisit keeps the HTTP head and drops the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = [f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{_ID}{page_id}>",
            f"WARC-Target-URI: {' '.join(url.split())}", "WARC-Date: 1970-01-01T00:00:00Z",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(digest).decode()}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{_ID}{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    block = http + (payload if refers_to is None else b"")
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return gzip.compress(b"WARC/1.1\r\n" + "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 3, mtime=0)


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8").split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def parse_record(member: bytes) -> dict:
    """The fields of one gzipped record; a response's payload is checked against its digest."""
    record = gzip.decompress(member)
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = _headers(head)
    http, _, payload = rest[:int(warc["content-length"])].partition(b"\r\n\r\n")
    digest = base64.b32decode(warc["warc-payload-digest"].removeprefix("sha1:"))
    refers_to = warc.get("warc-refers-to")
    if refers_to is None and hashlib.sha1(payload).digest() != digest:
        raise ValueError(f"payload of {warc['warc-record-id']} does not match its digest")
    return {"page_id": int(warc["warc-record-id"].strip("<>").removeprefix(_ID)), "url": warc["warc-target-uri"],
            "record_type": warc["warc-type"], "payload_bytes": int(_headers(http)["content-length"]),
            "payload_digest": digest.hex(), "payload": payload if refers_to is None else None,
            "refers_to": None if refers_to is None else int(refers_to.strip("<>").removeprefix(_ID))}


# -- one archive --------------------------------------------------------------------------------

def write_archive(out, records: Iterator[tuple[int, bytes]]) -> int:
    """Write (page id, record) pairs to an open stream as one archive; returns their number."""
    index, at = [], 0
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
        with archive.open(zipfile.ZipInfo(DATA), "w", force_zip64=True) as data:
            for page_id, record in records:
                data.write(record)
                index.append(f"{page_id} {at} {len(record)}\n")
                at += len(record)
        with archive.open(zipfile.ZipInfo(INDEX), "w", force_zip64=True) as data:
            data.write("".join(index).encode())
    return len(index)


def _read(file, at: int, size: int) -> bytes:
    file.seek(at)
    return file.read(size)


def stored_members(file, size: int) -> dict[str, tuple[int, int]]:
    """Offset and length of the data of every stored member, from the central directory."""
    tail_at = max(0, size - 65_557)  # the longest possible end record
    tail = _read(file, tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP archive: no end of central directory")
    entries, length, start = struct.unpack_from("<HII", tail, end + 10)
    locator = end - 20
    if locator >= 0 and tail[locator:locator + 4] == b"PK\x06\x07":
        at, = struct.unpack_from("<Q", tail, locator + 8)
        entries, length, start = struct.unpack_from("<QQQ", _read(file, at, 56), 32)
    directory, at, members = _read(file, start, length), 0, {}
    for _ in range(entries):
        if directory[at:at + 4] != b"PK\x01\x02":
            raise ValueError("damaged central directory")
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, plain, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + n_name].decode("utf-8")
        extra, k = directory[at + 46 + n_name:at + 46 + n_name + n_extra], 0
        while k + 4 <= len(extra):
            kind, n = struct.unpack_from("<HH", extra, k)
            if kind == 1:  # ZIP64: only the fields that overflowed, in this order
                wide = list(struct.unpack_from(f"<{n // 8}Q", extra, k + 4))
                plain = wide.pop(0) if plain == 0xFFFFFFFF else plain
                packed = wide.pop(0) if packed == 0xFFFFFFFF else packed
                header = wide.pop(0) if header == 0xFFFFFFFF else header
            k += 4 + n
        if method == 0:
            n_name_here, n_extra_here = struct.unpack("<HH", _read(file, header + 26, 4))
            members[name] = (header + 30 + n_name_here + n_extra_here, packed)
        at += 46 + n_name + n_extra + n_comment
    return members


def read_archive(file, size: int) -> Iterator[dict]:
    """Every record that the archive's index names, fetched by byte range."""
    members = stored_members(file, size)
    data, _ = members[DATA]
    for line in _read(file, *members[INDEX]).decode().splitlines():
        _, at, length = map(int, line.split())
        yield parse_record(_read(file, data + at, length))


# -- tables -------------------------------------------------------------------------------------

def with_revisits(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Add payload, its SHA-1 and ``refers_to``: the largest page id with an equal payload.

    Payloads under ``min_bytes`` and the record referred to itself get null.  Only digests that occur
    more than once are joined back.
    """
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"),
                        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    shared = (rows.filter(F.octet_length("payload") >= min_bytes)
                  .groupBy("digest").agg(F.max("page_id").alias("largest"), F.count(F.lit(1)).alias("n"))
                  .filter("n > 1").drop("n"))
    own = F.col("page_id") == F.col("largest")
    return (rows.join(shared, "digest", "left")
                .select("page_id", "url", "payload", "digest", F.when(~own, F.col("largest")).alias("refers_to")))


def write_archives(records: DataFrame, root: str) -> DataFrame:
    """Write one archive per task under ``root``; returns the table (path, records) of finished ones."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = arrow_fs.FileSystem.from_uri(root)
        files.create_dir(base, recursive=True)
        path = f"{base}/{uuid.uuid4().hex}.wacz"
        rows = (row for batch in batches for part in range(0, batch.num_rows, 64)
                for row in batch.slice(part, 64).to_pylist())
        first = next(rows, None)
        if first is None:
            return

        def encoded():
            row = first
            while row is not None:
                yield row["page_id"], record_bytes(row["page_id"], row["url"], row["payload"],
                                                   bytes.fromhex(row["digest"]), row["refers_to"])
                row = next(rows, None)

        with files.open_output_stream(path) as out:
            n = write_archive(out, encoded())
        yield pa.record_batch([pa.array([path.rpartition("/")[2]]), pa.array([n], pa.int64())],
                              names=["name", "n_records"])

    written = records.mapInArrow(write, "name string, n_records long")
    written.write.parquet(f"{root}-manifest")
    return records.sparkSession.read.parquet(f"{root}-manifest")


RECORD = ("page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
          "payload binary, refers_to long")


def read_archives(manifest: DataFrame, root: str, payloads: bool = True) -> DataFrame:
    """All records of the archives in ``manifest``; an archive is read record by record."""
    schema = RECORD if payloads else RECORD.replace("payload binary, ", "")
    names = [c.split()[0] for c in schema.split(", ")]
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    arrow = pa.schema([(c.split()[0], types[c.split()[1]]) for c in schema.split(", ")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = arrow_fs.FileSystem.from_uri(root)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                path, rows, size = f"{base}/{name}", [], 0
                with files.open_input_file(path) as file:
                    for record in read_archive(file, file.size()):
                        rows.append({k: record[k] for k in names})
                        size += record["payload_bytes"] if payloads else 0
                        if len(rows) >= 1000 or size > 8_000_000:
                            yield pa.RecordBatch.from_pylist(rows, arrow)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, arrow)

    # One row per archive: deal them out, so that each task reads few.
    n = max(1, manifest.count())
    return manifest.select("name").repartition(n).mapInArrow(read, schema)


def archive_pages(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Write every page as a WARC record and read all records back from the archives.

    Null pages have an empty payload, null addresses an empty one; pages without an id are left out, as
    nothing could refer to them.  Repeated page ids give repeated records.  An empty table gives no rows.
    """
    root = new_run_root(pages.sparkSession, "archives")
    root = root if "://" in root or root.startswith("file:") else f"file://{root}"
    manifest = write_archives(with_revisits(pages.filter(F.col("page_id").isNotNull()), min_bytes), root)
    return read_archives(manifest, root, payloads=False)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Per page, what its archived record says: payload size and digest, and what it revisits."""
    return archive_pages(spark.read.parquet(f"{folder}/pages.parquet")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
