"""Web archives (WARC) as bundles of independent Zstandard frames, with a seek table at the end.

Any Zstandard reader unpacks such a file whole; with the seek table, one frame is enough to
read one record. The index that writing returns says which frame, and where in it.
Archives are written by the tasks themselves, so their folder must be one that all executors
reach: a mounted path, or a URI that Arrow's file systems know (``s3://``, ``gs://``, ``hdfs://``).
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillrecon.llm.scratch import keep

#: Bytes of records that share a frame, and of frames that share an archive.
FRAME_BYTES, ARCHIVE_BYTES = 1 << 20, 1 << 30

# The seekable format: a table of (compressed, plain) frame sizes in a skippable frame, closed by
# the number of frames, a descriptor and the magic number.
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_FOOTER = struct.Struct("<IBI")

INDEX_DDL = "page_id bigint, archive string, frame int, start bigint, length bigint"
RECORD_DDL = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    body = b"".join(struct.pack("<II", *sizes) for sizes in frames) + _FOOTER.pack(len(frames), 0, _SEEKABLE)
    return struct.pack("<II", _SKIPPABLE, len(body)) + body


def read_seek_table(archive: pa.NativeFile) -> list[tuple[int, int]]:
    """Where each frame of an archive starts, and its compressed size."""
    end = archive.size()
    archive.seek(end - _FOOTER.size)
    count, flags, magic = _FOOTER.unpack(archive.read(_FOOTER.size))
    if magic != _SEEKABLE:
        raise ValueError("an archive without a seek table")
    entry = 12 if flags & 0x80 else 8  # with or without a checksum
    archive.seek(end - _FOOTER.size - count * entry)
    table = archive.read(count * entry)
    at, out = 0, []
    for i in range(count):
        packed = int.from_bytes(table[i * entry : i * entry + 4], "little")
        out.append((at, packed))
        at += packed
    return out


def read_frame(archive: pa.NativeFile, place: tuple[int, int]) -> bytes:
    archive.seek(place[0])
    return zstandard.ZstdDecompressor().decompress(archive.read(place[1]))


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    if re.match(r"file:|/", path):
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", path)
    return fs.FileSystem.from_uri(path)


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'unnamed' if page_id is None else page_id}>"


def _page_id(name: str) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", name)
    return int(found[1]) if found else None


def _bare(text: str | None) -> str:
    """A header's value on one line."""
    return re.sub(r"[\r\n]", lambda m: f"%{ord(m[0]):02X}", text or "")


def record(page_id: int | None, url: str | None, date: str, payload: bytes, first: int | None, revisit: bool) -> bytes:
    """One WARC record of a page. A revisit names the response with the same payload and has the HTTP header alone."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    lines = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_name(page_id)}", f"WARC-Date: {date}",
        f"WARC-Target-URI: {_bare(url)}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
        *([f"WARC-Refers-To: {_name(first)}", f"WARC-Profile: {REVISIT}"] if revisit else []), f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(text: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in text.decode().split("\r\n")[1:])


def parse_records(frame: bytes, at: int = 0) -> Iterator[tuple]:
    """The records of a frame from ``at`` on, in the columns of ``RECORD_DDL``. A payload that its digest doesn't fit is an error."""
    while at < len(frame):
        body = frame.index(b"\r\n\r\n", at) + 4
        head = _headers(frame[at : body - 4])
        at = body + int(head["Content-Length"])
        http_end = frame.index(b"\r\n\r\n", body, at) + 4
        http, payload = _headers(frame[body : http_end - 4]), frame[http_end:at]
        digest, revisit = head["WARC-Payload-Digest"].removeprefix("sha1:"), head["WARC-Type"] == "revisit"
        if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"the payload of {head['WARC-Record-ID']} is damaged")
        refers = _page_id(head["WARC-Refers-To"]) if revisit else None
        yield _page_id(head["WARC-Record-ID"]), head["WARC-Target-URI"], head["WARC-Type"], refers, int(http["Content-Length"]), digest, None if revisit else payload
        at += 4


def _batch(rows: list[tuple], ddl: str) -> pa.RecordBatch:
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    names, types = zip(*(c.split() for c in ddl.split(", ")))
    return pa.record_batch([pa.array(c, kinds[t]) for c, t in zip(zip(*rows), types)], names=names)


def _write(folder: str, date: str, frame_bytes: int, archive_bytes: int):
    """Write a task's records as archives and return their places. Each attempt has files of its own."""
    def archives(records: Iterator[tuple[int | None, bytes]]) -> Iterator[pa.RecordBatch]:
        task, number, ahead = TaskContext.get(), 0, next(records, None)
        pack = zstandard.ZstdCompressor(level=3).compress
        while ahead is not None:
            name = f"pages-{task.partitionId():05d}-{task.taskAttemptId()}-{number:03d}.warc.zst"
            system, path = _opened(f"{folder}/{name}")
            frames: list[tuple[int, int]] = []
            with system.open_output_stream(path, compression=None) as out:
                while ahead is not None and out.tell() < archive_bytes:
                    places, parts, size = [], [], 0
                    while ahead is not None and (not parts or size + len(ahead[1]) <= frame_bytes):
                        places.append((ahead[0], f"{folder}/{name}", len(frames), size, len(ahead[1])))
                        parts.append(ahead[1])
                        size += len(ahead[1])
                        ahead = next(records, None)
                    frame = pack(b"".join(parts))
                    out.write(frame)
                    frames.append((len(frame), size))
                    yield _batch(places, INDEX_DDL)
                out.write(seek_table(frames))
            number += 1

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ("page_id", "url", "payload", "first", "revisit")
        rows = (row for b in batches for row in zip(*(b.column(c) for c in columns)))
        plain = (tuple(v.as_py() for v in row) for row in rows)
        yield from archives((i, record(i, url, date, payload, first, again)) for i, url, payload, first, again in plain)

    return run


def write_archives(
    pages: DataFrame, folder: str, least_bytes: int = 0, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    frame_bytes: int = FRAME_BYTES, archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write a WARC record for every page into archives under ``folder``; returns their index.

    The index has ``page_id, archive, frame, start, length``: the record's place within its
    frame, unpacked. Of pages with the same payload of ``least_bytes`` or more, the one with the
    smallest id is a response and the others are revisits of it; all other pages are responses.
    A null html is an empty payload and a null url an empty one. Rows that repeat both id and
    payload have a record each, of the same type; rows without an id are responses.
    """
    folder = folder.rstrip("/")
    system, path = _opened(folder)
    system.create_dir(path, recursive=True)
    html = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    read = pages.select(F.col(id_col).cast("bigint").alias("page_id"), F.col(url_col).alias("url"), html.alias("payload"))
    read = read.withColumn("digest", F.unhex(F.sha1("payload")))
    # Digests move alone; of the pages, only revisits are looked up again, by their own key.
    digests = keep(read.where(F.length("payload") >= least_bytes).select("page_id", "digest"), "digests")
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("first"))
    again = digests.join(firsts, "digest").where("page_id > first").distinct()
    records = read.join(keep(again, "revisits"), ["page_id", "digest"], "left").withColumn("revisit", F.col("first").isNotNull())
    date = pages.sparkSession.sql("select date_format(now(), \"yyyy-MM-dd'T'HH:mm:ss'Z'\")").first()[0]
    records = records.select("page_id", "url", "payload", "first", "revisit")
    return keep(records.mapInArrow(_write(folder, date, frame_bytes, archive_bytes), INDEX_DDL), "archive-index")


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name in batch.column("archive").to_pylist():
            system, path = _opened(name)
            with system.open_input_file(path) as archive:
                for place in read_seek_table(archive):
                    yield _batch(list(parse_records(read_frame(archive, place))), RECORD_DDL)


def read_archives(spark: SparkSession, index: DataFrame) -> DataFrame:
    """All records of the archives in ``index``: ``page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload``.

    Sizes and digests are those of the full payload, which a revisit itself doesn't hold. Each payload is checked against its digest.
    """
    return index.groupBy("archive").count().select("archive").repartition("archive").mapInArrow(_read, RECORD_DDL)


def _fetch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        name, at, archive, frame = None, None, None, b""
        for row in batch.to_pylist():
            if row["archive"] != name:
                system, path = _opened(row["archive"])
                archive, name, at = system.open_input_file(path), row["archive"], None
                places = read_seek_table(archive)
            if row["frame"] != at:
                frame, at = read_frame(archive, places[row["frame"]]), row["frame"]
            yield _batch([next(parse_records(frame, row["start"]))], RECORD_DDL)


def fetch_records(index: DataFrame, wanted: DataFrame) -> DataFrame:
    """The records of the pages in ``wanted`` (``page_id``), unpacking only the frames that hold them."""
    places = index.join(wanted.select("page_id").distinct(), "page_id", "left_semi")
    return places.repartition("archive").sortWithinPartitions("archive", "frame", "start").mapInArrow(_fetch, RECORD_DDL)
