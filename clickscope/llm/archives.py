"""Dictionary-compressed web archives: WARC records as single Zstandard frames.

A file starts with a skippable frame that holds the dictionary its records
were compressed with, built from records of that file. Every record is a
frame of its own, so a reader can start at any record. Pages with equal
payloads are stored once: one is the response, the others revisit it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from typing import IO

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.files import read_file, whole_file
from clickscope.llm.tables import read_table, saved

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 32_768
SAMPLE_BYTES = 2_000_000
LEVEL = 3
CAPTURED = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE = "urn:page:"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record: a response with its payload, or a revisit that keeps the HTTP header alone."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<{PAGE}{page_id}>"),
        ("WARC-Date", CAPTURED),
        ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if url:
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<{PAGE}{refers_to}>"), ("WARC-Profile", REVISIT_PROFILE)]
    header = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return header.encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict[str, object]:
    """The fields of a record and its payload (None for a revisit)."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    return fields | {"payload_bytes": length, "payload": payload if fields["WARC-Type"] == "response" else None}


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary of what ``records`` share, or None if they are too few or too short to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=256, d=8)
    except zstandard.ZstdError:
        return None


def _write_records(out: IO[bytes], records: Iterator[bytes]) -> int:
    """Write an archive, with a dictionary of its first SAMPLE_BYTES; returns the records written."""
    sample: list[bytes] = []
    size = written = 0
    compressor = None
    for record in records:
        if compressor is None:
            sample.append(record)
            size += len(record)
            if size < SAMPLE_BYTES:
                continue
            compressor = _begin(out, sample)
            written += _compress(out, compressor, sample)
        else:
            written += _compress(out, compressor, [record])
    if compressor is None:
        written += _compress(out, _begin(out, sample), sample)
    return written


def _begin(out: IO[bytes], sample: list[bytes]) -> zstandard.ZstdCompressor:
    dictionary = build_dictionary(sample)
    if dictionary is None:
        return zstandard.ZstdCompressor(level=LEVEL)
    data = dictionary.as_bytes()
    out.write(struct.pack("<II", DICTIONARY_FRAME, len(data)) + data)
    dictionary.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary)


def _compress(out: IO[bytes], compressor: zstandard.ZstdCompressor, records: list[bytes]) -> int:
    for record in records:
        out.write(compressor.compress(record))
    return len(records)


def read_records(file: IO[bytes]) -> Iterator[bytes]:
    """The records of an archive, one frame at a time."""
    dictionary, held = None, b""
    start = file.read(8)
    if len(start) == 8 and struct.unpack("<I", start[:4])[0] == DICTIONARY_FRAME:
        dictionary = zstandard.ZstdCompressionDict(file.read(struct.unpack("<I", start[4:])[0]))
    else:
        held = start
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary) if dictionary else zstandard.ZstdDecompressor()
    while held or (held := file.read(1 << 20)):
        frame = decompressor.decompressobj()
        parts = [frame.decompress(held)]
        while not frame.eof:
            more = file.read(1 << 20)
            if not more:
                raise ValueError("the archive ends inside a record")
            parts.append(frame.decompress(more))
        held = frame.unused_data
        yield b"".join(parts)


def name_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``pages`` (page_id, url, html) with ``refers_to``: the page whose equal payload is stored instead, or null.

    Of pages with equal payloads of at least ``least_bytes``, the one with
    the largest page_id is stored. Only digests that occur twice are
    joined back, so a page without copies meets no other.
    """
    payload = F.coalesce("html", F.lit(""))
    digested = pages.select("page_id", "url", "html", F.sha1(payload.cast("binary")).alias("_digest"))
    long_enough = F.octet_length(payload) >= least_bytes
    kept = (
        digested.where(long_enough).groupBy("_digest").agg(F.max("page_id").alias("_stored"), F.count(F.lit(1)).alias("_copies"))
    ).where("_copies > 1")
    return digested.join(kept, "_digest", "left").select(
        "page_id", "url", "html", F.when(F.col("page_id") != F.col("_stored"), F.col("_stored")).alias("refers_to")
    )


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write one archive per partition of ``pages`` under ``folder``; returns file and records of each.

    A null html is an empty payload, a null url leaves the target out.
    Rows with equal page_id and payload are all stored as responses.
    """

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        first = next((f for f in frames if len(f)), None)
        if first is None:
            return
        name = f"pages-{TaskContext.get().partitionId():06d}.warc.zst"

        def records() -> Iterator[bytes]:
            frame = first
            while frame is not None:
                for page, url, html, refers in zip(frame["page_id"], frame["url"], frame["html"], frame["refers_to"], strict=True):
                    yield format_record(int(page), url, (html or "").encode(), None if refers == "" else int(refers))
                frame = next(frames, None)

        with whole_file(folder, name) as out:
            written = _write_records(out, records())
        yield pd.DataFrame({"file": [name], "records": [written]})

    # As text, a null id can't turn the column into floating-point numbers.
    named = name_revisits(pages, least_bytes).withColumn("refers_to", F.coalesce(F.col("refers_to").cast("string"), F.lit("")))
    return named.mapInPandas(write, "file string, records long")


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """One row per record: page_id, payload_bytes, payload_digest, record_type, refers_to, sound.

    ``sound`` tells whether a response's payload has the digest and length
    its record states.
    """

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for name in (n for frame in frames for n in frame["file"]):
            rows = []
            with read_file(folder, name) as file:
                for record in map(parse_record, read_records(file)):
                    digest = record["WARC-Payload-Digest"].removeprefix("sha1:")
                    payload, refers = record["payload"], record.get("WARC-Refers-To")
                    rows.append((
                        int(record["WARC-Record-ID"].strip("<>").removeprefix(PAGE)),
                        record["payload_bytes"],
                        digest,
                        record["WARC-Type"],
                        refers and refers.strip("<>").removeprefix(PAGE),
                        payload is None or (len(payload) == record["payload_bytes"] and payload_digest(payload) == digest),
                    ))
                    if len(rows) == 10_000:
                        yield pd.DataFrame(rows)
                        rows = []
            yield pd.DataFrame(rows, columns=range(6))

    columns = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to string, sound boolean"

    def named(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in read(frames):
            frame.columns = [c.split()[0] for c in columns.split(", ")]
            yield frame

    spread = files.select("file").repartition(max(1, files.count()), "file")
    return spread.mapInPandas(named, columns).withColumn("refers_to", F.col("refers_to").cast("long"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and report every record as read back from the archives."""
    rounds = saved(spark, "page_archives")
    folder = f"{rounds.root}/warc"
    files = rounds.save(write_archives(read_table(spark, data_dir, "pages"), folder))
    return read_archives(files, folder)
