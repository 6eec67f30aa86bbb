"""Read and write web pages as WARC 1.1 archives, with one gzip member per record and deduplicated payloads.

The Parquet table ``manifest`` next to the archives lists the committed files; orphans from failed tasks are excluded.
"""

from __future__ import annotations

import hashlib
import string
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tallyhouse.llm import tasks
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import materialize
from tallyhouse.sources.files import Folder, ScratchFolder

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_MANIFEST_SCHEMA = "file string, n_records long, n_bytes long"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """A parsed WARC record. Size and digest describe the full payload, even for a revisit, which does not store it."""

    page_id: int
    url: str
    date: str
    record_type: str
    payload_digest: str
    payload_bytes: int
    refers_to: int | None
    file: str
    offset: int
    length: int
    payload: bytes | None


RECORD_SCHEMA = (
    "page_id long, url string, date string, record_type string, payload_digest string, payload_bytes long, "
    "refers_to long, file string, offset long, length long"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: str | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 256 << 20,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new ``folder`` and return the manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: all rows with the smallest id are written as
    response records and the rest as revisit records. Rows with a null id are dropped, null html is treated as empty,
    and a missing url becomes ``urn:page:<id>``. ``captured_at`` names a timestamp column; missing timestamps default
    to the Unix epoch. Payloads are never split across records. Other columns are ignored, and empty input produces
    an empty manifest.
    """
    spark = pages.sparkSession
    output_dir = Folder(spark, folder)
    output_dir.create()
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    epoch_seconds = (
        F.coalesce(F.unix_seconds(captured_at), F.lit(0)) if captured_at else F.lit(0)
    )
    utc_timestamp = F.timestamp_add(
        "SECOND", epoch_seconds, F.lit("1970-01-01").cast("timestamp_ntz")
    )
    captures = pages.where(F.col("page_id").isNotNull()).select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.concat(F.translate(utc_timestamp.cast("string"), " ", "T"), F.lit("Z")).alias(
            "date"
        ),
        F.sha2(payload, 256).alias("digest"),
        F.length(payload).alias("size"),
        payload.alias("payload"),
    )
    with ScratchFolder(spark) as scratch:
        revisits = _find_revisits(
            captures.where(F.col("size") >= min_revisit_bytes).drop("payload"),
            scratch.path,
        )
        responses = captures.join(
            revisits.select("page_id", "digest"), ["page_id", "digest"], "left_anti"
        )
        records = responses.unionByName(
            revisits.withColumn("payload", F.lit(b"")), allowMissingColumns=True
        )
        write_partition = partial(_write_files, output_dir.path, archive_bytes)
        manifest = tasks.map_batches(records, write_partition, _MANIFEST_SCHEMA)
        manifest.write.parquet(f"{output_dir.path}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest, which holds each archive's ``file`` name, ``n_records`` and ``n_bytes``."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read every ``Record`` in the archives. A truncated record or a payload digest mismatch raises an error."""
    schema = DataType.fromDDL(f"{RECORD_SCHEMA}, payload binary")
    arrow_schema = to_arrow_schema(schema)

    def to_arrow_batches(records: Iterator[Record]) -> tasks.Batches:
        for chunk in batched(records, 128):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=arrow_schema)

    return map_archives(spark, folder, to_arrow_batches, schema)


def map_archives(
    spark: SparkSession,
    folder: str,
    func: Callable[[Iterator[Record]], tasks.Batches],
    schema: str | DataType,
) -> DataFrame:
    """Apply ``func`` to each archive's record iterator, using roughly one task per archive."""
    folder = Folder(spark, folder).path
    files = read_manifest(spark, folder).select("file")

    def read_partition(batches: tasks.Batches) -> tasks.Batches:
        for batch in batches:
            for name in batch["file"].to_pylist():
                with tasks.open_file(f"{folder}/{name}") as file:
                    yield from func(
                        _parse_record(content, name, *span)
                        for content, *span in _iter_gzip_members(file)
                    )

    return tasks.map_batches(
        files.repartitionByRange(max(files.count(), 1), "file"), read_partition, schema
    )


def _find_revisits(captures: DataFrame, folder: str) -> DataFrame:
    """Return captures that share a digest with a smaller page id, with the first such capture as ``original``.

    Only metadata is shuffled by digest, never payloads.
    """
    captures = materialize(captures, folder)
    originals = (
        captures.groupBy("digest")
        .agg(
            F.min(F.struct("page_id", "url", "date", "digest")).alias("original"),
            F.max("page_id").alias("last"),
        )
        .where("last > original.page_id")
        .drop("last")
    )
    return materialize(
        lookup_join(captures, originals, "digest", "inner").where(
            "page_id > original.page_id"
        ),
        folder,
    )


def _write_files(
    folder: str, archive_bytes: int, batches: tasks.Batches
) -> tasks.Batches:
    captures = chain.from_iterable(
        batch.to_pylist() for batch in tasks.slice_batches(batches, "payload")
    )
    for first_capture in captures:
        entry = {"file": tasks.new_file_name(".warc.gz"), "n_records": 0, "n_bytes": 0}
        with tasks.create_file(f"{folder}/{entry['file']}") as file:
            for capture in chain([first_capture], captures):
                entry["n_records"] += 1
                entry["n_bytes"] += file.write(
                    zlib.compress(
                        _serialize_record(capture), level=3, wbits=_GZIP_WBITS
                    )
                )
                if entry["n_bytes"] >= archive_bytes:
                    break
        yield pa.RecordBatch.from_pylist([entry])


def _serialize_record(capture: dict) -> bytes:
    original = capture["original"]
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {capture['size']}"
    block = http_header.encode() + _BLANK_LINE + capture["payload"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(capture),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": _target_uri(capture),
        "WARC-Payload-Digest": f"sha256:{capture['digest']}",
        "Page-ID": capture["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": original["date"],
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    warc_header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return warc_header.encode() + _BLANK_LINE + block + _BLANK_LINE


def _target_uri(capture: dict) -> str:
    """Percent-encode the URL to printable ASCII so that it cannot corrupt a header or an index line."""
    return quote(
        capture["url"] or f"urn:page:{capture['page_id']}", safe=string.punctuation
    )


def _record_id(capture: dict) -> str:
    name = f"{_target_uri(capture)} {capture['date']} {capture['page_id']} {capture['digest']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _iter_gzip_members(file: pa.NativeFile) -> Iterator[tuple[bytes, int, int]]:
    """Yield the decompressed content, offset and compressed length of each gzip member."""
    offset, buffer = 0, b""
    while buffer := buffer or file.read(1 << 16):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = [decompressor.decompress(buffer)]
        while not decompressor.eof:
            if not (chunk := file.read(1 << 16)):
                raise ValueError(f"the record at offset {offset} is truncated")
            parts.append(decompressor.decompress(chunk))
        buffer = decompressor.unused_data
        end = file.tell() - len(buffer)
        yield b"".join(parts), offset, end - offset
        offset = end


def _parse_record(content: bytes, file_name: str, offset: int, length: int) -> Record:
    fields, body = _parse_headers(content)
    http_headers, payload = _parse_headers(body[: int(fields["Content-Length"])])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(
            f"the payload at offset {offset} of {file_name} does not match its digest"
        )
    return Record(
        page_id=int(fields["Page-ID"]),
        url=fields["WARC-Target-URI"],
        date=fields["WARC-Date"],
        record_type=fields["WARC-Type"],
        payload_digest=digest,
        payload_bytes=(
            len(payload) if is_response else int(http_headers["Content-Length"])
        ),
        refers_to=None if is_response else int(fields["Refers-To-Page-ID"]),
        file=file_name,
        offset=offset,
        length=length,
        payload=payload if is_response else None,
    )


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body
