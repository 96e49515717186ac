"""Writing pages to WARC archives and reading archives, damaged ones too.

``write_archives`` writes one record per row, each in a gzip member of its own,
so that damage to one leaves the others readable. Spark's text writer makes the
files, so a lost or repeated task never leaves half an archive. Of records with
equal payloads only one keeps it; the others are ``revisit`` records that name
it.

``read_archives`` checks every record: version line, headers, block length, end
mark and digests. Where a check fails, it goes on to the next version line (or
gzip member) that starts a valid record, and returns the bytes between as a row
with ``problem`` set, so nothing is lost without a trace. Of a damaged gzip member
it returns the records that can still be unpacked.

Odd input: a null payload is archived as an empty one, a null id as ``none``, a
null target is left out. Rows that repeat the id that keeps a payload keep it
too. An empty table gives an archive without records. Records of more than
``MOST_RECORD`` bytes are checked piece by piece and come back with their size and
a null payload, since a row can't hold them.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from tempfile import SpooledTemporaryFile

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REVISIT_BYTES = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = "\r\n\r\n"
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
MEMBER = b"\x1f\x8b\x08"
#: An empty gzip member. The text writer needs something between rows, and this adds nothing to what is unpacked.
BETWEEN = bytes.fromhex("1f8b08000000000000ff03000000000000000000")
CHUNK = 1 << 20
HEADER = 1 << 16
MOST_RECORD = 1 << 30

SCHEMA = (
    "archive string, offset bigint, length bigint, problem string, record_type string, record_id string, "
    "refers_to string, target_uri string, payload_digest string, payload_bytes bigint, payload binary"
)


def _urn(name: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(name.cast("string"), F.lit("none")), F.lit(">"))


def _headers(*pairs: tuple[str, Column]) -> Column:
    return F.concat(*[F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit("")) for name, value in pairs])


def _compressed(records: pd.Series) -> pd.Series:
    return records.map(lambda record: gzip.compress(record, 6, mtime=0))


def write_archives(pages: DataFrame, path: str, record_id: str = "page_id", target: str = "url", payload: str = "html", revisit_bytes: int = REVISIT_BYTES) -> None:
    """Write ``pages`` to gzip-compressed archives in the new folder ``path``.

    Of equal payloads of at least ``revisit_bytes`` bytes, the record with the
    largest id has it and the others are revisits.
    """
    body = F.coalesce(F.col(payload).cast("string"), F.lit(""))
    rows = pages.select(
        F.col(record_id).alias("id"), F.regexp_replace(F.col(target).cast("string"), r"[\x00-\x20\x7f]", "").alias("uri"),
        body.alias("body"), F.sha1(body.cast("binary")).alias("digest"), F.octet_length(body).alias("bytes"),
    )
    keepers = (
        rows.where(F.col("bytes") >= revisit_bytes).groupBy("digest")
        .agg(F.max("id").alias("keeper"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    )
    revisit = F.col("keeper").isNotNull() & ~F.col("id").eqNullSafe(F.col("keeper"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes"), F.lit(END))
    kept = rows.join(keepers, "digest", "left").withColumn("revisit", revisit)
    kept = kept.withColumn("block", F.concat(http, F.when(F.col("revisit"), "").otherwise(F.col("body"))))
    head = _headers(
        ("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        ("WARC-Record-ID", _urn(F.col("id"))),
        ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", F.col("uri")),
        ("WARC-Profile", F.when(F.col("revisit"), PROFILE)),
        ("WARC-Refers-To", F.when(F.col("revisit"), _urn(F.col("keeper")))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("WARC-Block-Digest", F.concat(F.lit("sha1:"), F.sha1(F.col("block").cast("binary")))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length("block")),
    )
    records = kept.select(F.concat(F.lit("WARC/1.1\r\n"), head, F.lit("\r\n"), "block", F.lit(END)).cast("binary").alias("record"))
    # The writer passes a string's bytes on as they are; the encoding is that of the separator.
    members = records.select(F.pandas_udf(_compressed, "binary")("record").cast("string"))
    members.write.option("encoding", "ISO-8859-1").option("lineSep", BETWEEN.decode("latin-1")).text(path)


class Window:
    """Bytes of a file at any place, read in large pieces."""

    def __init__(self, file, size: int):
        self.file, self.size, self.start, self.held = file, size, 0, b""

    def get(self, at: int, n: int) -> bytes:
        if at < self.start or at + n > self.start + len(self.held):
            self.file.seek(at)
            self.start, self.held = at, self.file.read(max(n, CHUNK))
        return self.held[at - self.start:at - self.start + n]

    def pieces(self, at: int, end: int) -> Iterator[bytes]:
        for start in range(at, end, CHUNK):
            yield self.get(start, min(CHUNK, end - start))

    def find(self, pattern: bytes, at: int) -> int:
        """The next place of ``pattern`` from ``at`` on, or the file's end."""
        while at < self.size:
            piece = self.get(at, CHUNK)
            found = piece.find(pattern)
            if found >= 0:
                return at + found
            at += max(1, len(piece) - len(pattern) + 1)
        return self.size


def _fields(raw: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in raw.split(b"\r\n"))
    return {name.strip().lower().decode("latin-1"): value.strip().decode("utf-8", "replace") for name, _, value in pairs}


def _matches(digest: str, pieces: Iterable[bytes]) -> bool:
    """Whether a labelled hexadecimal SHA-1 fits; other kinds of digests aren't checked."""
    kind, _, value = digest.partition(":")
    if kind.lower() != "sha1" or len(value) != 40:
        return True
    found = hashlib.sha1()
    for piece in pieces:
        found.update(piece)
    return found.hexdigest() == value.lower()


def read_record(source: Window, at: int) -> tuple[int, dict]:
    """The record at ``at`` and where it ends; ValueError says which check failed."""
    read = HEADER
    head = source.get(at, read)
    version = VERSION.match(head)
    if not version:
        raise ValueError("no version line")
    while (end := head.find(b"\r\n\r\n")) < 0:
        if at + read >= source.size:
            raise ValueError("headers without an end")
        read *= 4
        head = source.get(at, read)
    fields = _fields(head[version.end():end])
    if not fields.get("content-length", "").isdigit():
        raise ValueError("no block length")
    length, start = int(fields["content-length"]), at + end + 4
    stop = start + length
    if stop > source.size:
        raise ValueError("block length beyond the end of the archive")
    large = length > MOST_RECORD
    block = b"" if large else source.get(start, length + 4)[:length]
    if source.get(stop, 4) != b"\r\n\r\n":
        raise ValueError("no end mark after the block")
    if not _matches(fields.get("warc-block-digest", ""), source.pieces(start, stop) if large else [block]):
        raise ValueError("block digest differs")
    http, body = b"", start
    if fields.get("content-type", "").startswith("application/http"):
        found = source.find(b"\r\n\r\n", start) - start if large else block.find(b"\r\n\r\n")
        blank = start + found if 0 <= found < length else stop
        http, body = source.get(start, blank - start), min(blank + 4, stop)
    payload = None if large else block[body - start:]
    kind, size = fields.get("warc-type"), stop - body
    if kind == "revisit":
        told = _fields(http).get("content-length", "")
        payload, size = None, int(told) if told.isdigit() else None
    elif not _matches(fields.get("warc-payload-digest", ""), source.pieces(body, stop) if large else [payload]):
        raise ValueError("payload digest differs")
    return stop + 4, {
        "record_type": kind, "record_id": fields.get("warc-record-id"), "refers_to": fields.get("warc-refers-to"),
        "target_uri": fields.get("warc-target-uri"), "payload_digest": fields.get("warc-payload-digest", "").rpartition(":")[2] or None,
        "payload_bytes": size, "payload": payload,
    }


def salvage(source: Window) -> Iterator[dict]:
    """Records and gaps of an uncompressed archive in order; together they cover all its bytes."""
    at = 0
    while at < source.size:
        try:
            end, record = read_record(source, at)
        except ValueError as failure:
            end, record = at, {"problem": str(failure)}
            while end < source.size:
                end = source.find(b"WARC/1.", end + 1)
                try:
                    read_record(source, end)
                    break
                except ValueError:
                    continue
        yield {"offset": at, "length": end - at, **record}
        at = end


def _member(source: Window, at: int, out) -> int:
    """Unpack the gzip member at ``at`` into ``out``; returns where it ends.

    Before a ValueError, ``out`` gets all that can be unpacked.
    """
    unpack = zlib.decompressobj(31)
    while not unpack.eof:
        piece = source.get(at, CHUNK)
        if not piece:
            out.write(unpack.flush())
            raise ValueError("gzip member without an end")
        before = unpack.copy()
        try:
            out.write(unpack.decompress(piece))
        except zlib.error as failure:
            _unpack_until_failure(before, piece, out)
            raise ValueError("damaged gzip member") from failure
        at += len(piece) - len(unpack.unused_data)
    return at


def _unpack_until_failure(unpack, piece: bytes, out) -> None:
    """Unpack ``piece``, which is damaged, in ever smaller steps up to the damage."""
    step = len(piece)
    while step > 1:
        step = (step + 15) // 16
        for at in range(0, len(piece), step):
            before = unpack.copy()
            try:
                out.write(unpack.decompress(piece[at:at + step]))
            except zlib.error:
                unpack, piece = before, piece[at:at + step]
                break


def salvage_members(source: Window) -> Iterator[dict]:
    """Records and gaps of a compressed archive; offset and length are those of the gzip member.

    Records from a damaged member come before the gap that stands for the rest
    of it. Their length is null, since the gap's length covers the whole member.
    """
    at = 0
    gap, problem = None, None
    while at < source.size:
        with SpooledTemporaryFile(max_size=16 * CHUNK) as plain:
            try:
                end = _member(source, at, plain)
            except ValueError as failure:
                for part in salvage(Window(plain, plain.tell())):
                    if "problem" in part:
                        continue
                    if gap is not None and gap < at:
                        yield {"offset": gap, "length": at - gap, "problem": problem}
                    gap, problem = at, str(failure)
                    yield part | {"offset": at, "length": None}
                if gap is None:
                    gap, problem = at, str(failure)
                at = source.find(MEMBER, at + 1)
                if source.get(at, len(BETWEEN)) == BETWEEN:
                    at += len(BETWEEN)
                continue
            if gap is not None:
                yield {"offset": gap, "length": at - gap, "problem": problem}
                gap = None
            if source.get(end, len(BETWEEN)) == BETWEEN:
                end += len(BETWEEN)
            for part in salvage(Window(plain, plain.tell())):
                yield part | {"offset": at, "length": end - at}
            at = end
    if gap is not None:
        yield {"offset": gap, "length": at - gap, "problem": problem}


def _open(path: str) -> tuple[pa.NativeFile, int]:
    system, name = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
    return system.open_input_file(name), system.get_file_info(name).size


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """A row for each record and each gap of the archives in ``path``; ``payloads`` False leaves ``payload`` null."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path")
    schema = pa.schema([
        (name, {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}[kind])
        for name, kind in (column.split() for column in SCHEMA.split(", "))
    ])

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (name for batch in batches for name in batch.column(0).to_pylist()):
            file, size = _open(name)
            with file:
                source, rows, held = Window(file, size), [], 0
                found = salvage_members(source) if source.get(0, 3) == MEMBER else salvage(source)
                for part in found:
                    if not payloads:
                        part.pop("payload", None)
                    rows.append({"archive": name, **part})
                    held += len(part.get("payload") or b"") + 200
                    if held > 8 * CHUNK:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return files.mapInArrow(parts, SCHEMA)
