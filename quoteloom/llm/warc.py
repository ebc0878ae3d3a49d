"""Read and write WARC 1.1 archives of web pages, stored as seekable Zstandard bundles indexed by record id.

An archive is a directory containing `bundles/*.warc.zst` and a Parquet table, `index`, that maps each record to its
bundle, frame and offset within the frame. Tasks write bundles under unique names, and Spark commits index rows only for
successful attempts. All reads go through the index, so orphaned files from lost executors are never visible.

The directory must be accessible to both Spark and Arrow, for example on a shared mount, HDFS or S3.
"""

from __future__ import annotations

import base64
import string
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote, urlsplit
from uuid import uuid4

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    md5,
    octet_length,
    regexp_replace,
    sha1,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from quoteloom.folders import materialize
from quoteloom.llm.seekable import SeekableReader, SeekableWriter

MIN_REVISIT_BYTES = 1000
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20

_RECORDS_PER_BUNDLE = 100_000
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"  # Defined by the WARC spec
_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    revisit_bytes: int = MIN_REVISIT_BYTES,
    frame_bytes: int = FRAME_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
) -> None:
    """Write a new archive with one record per (`page_id`, `url`, `html`) row. `captured_at` defaults to now.

    Identical payloads of at least `revisit_bytes` are deduplicated: the page with the largest id is stored as a
    response record and the others as revisit records. Rows tied for the largest id and rows with a null id are all
    stored as responses. Duplicate rows produce duplicate records with the same record id.

    Null HTML becomes an empty payload and a missing URL becomes `about:blank`. Pages larger than a frame are not split.
    Empty input produces an archive with no bundles.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    page_id = col("page_id")
    digest = col("digest")
    records = (
        pages.select(
            page_id.cast("long"), col("url").cast("binary"), payload.alias("payload")
        )
        .withColumn("digest", sha1("payload"))
        .withColumn("record_id", _record_id(to_json(struct(page_id, "url", digest))))
    )
    originals = (
        records.where((octet_length("payload") >= revisit_bytes) & page_id.isNotNull())
        .select(digest, struct(page_id, "record_id", "url").alias("page"))
        .groupBy(digest)
        .agg(F.max("page").alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
        .drop("copies")
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(
        _write_bundles,
        folder=folder,
        date=date,
        frame_bytes=frame_bytes,
        bundle_bytes=bundle_bytes,
    )
    # Materialize the originals so Spark knows their size and can broadcast them if small, without shuffling the pages.
    (
        records.join(materialize(originals, "originals"), "digest", "left")
        .withColumn(
            "original", when(page_id < col("original.page_id"), col("original"))
        )
        .mapInArrow(write, from_arrow_schema(_INDEX_SCHEMA))
        .write.parquet(f"{folder}/index")
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: each `record_id` with its `bundle`, `frame`, and `offset` and `length` in the decoded frame."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def read_records(
    spark: SparkSession, folder: str, record_ids: DataFrame | None = None
) -> DataFrame:
    """Read all records, or those whose `record_id` is in `record_ids`, fetching and decoding only the required frames.

    Returns `record_id`, `record_type`, `page_id`, `url`, `payload` (responses) and `refers_to_record` (revisits).
    """
    index = read_index(spark, folder)
    if record_ids is not None:
        index = index.join(record_ids.select("record_id"), "record_id", "left_semi")
    # Index rows are small but expensive to process, so use an explicit partition count to prevent AQE coalescing.
    n_partitions = max(spark.sparkContext.defaultParallelism, len(index.inputFiles()))
    return (
        index.select("bundle", "frame", "offset", "length")
        .repartition(n_partitions, "bundle", "frame")
        .sortWithinPartitions("bundle", "frame", "offset")
        .mapInArrow(
            partial(_read_frames, folder=folder), from_arrow_schema(_RECORD_SCHEMA)
        )
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's `columns` from the response it references, and add that response's page id as `refers_to`.

    `records` is scanned three times, so materialize it first if it is expensive to compute.
    """
    is_revisit = col("record_type") == "revisit"
    responses = records.where(~is_revisit)
    targets = responses.select(
        col("record_id").alias("refers_to_record"),
        col("page_id").alias("refers_to"),
        *columns,
    ).distinct()
    revisits = records.where(is_revisit).drop(*columns)
    return responses.unionByName(
        revisits.join(targets, "refers_to_record", "left"), allowMissingColumns=True
    )


def _record_id(name: Column) -> Column:
    """Build a deterministic name-based UUID (version 3), so that rewriting a page produces the same record id."""
    return regexp_replace(
        md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _resolve_bundle_dir(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    uri = urlsplit(folder)
    if uri.scheme in ("", "file"):
        return pyarrow.fs.LocalFileSystem(), f"{uri.path}/bundles"
    return pyarrow.fs.FileSystem.from_uri(
        f"{folder}/bundles".replace("s3a://", "s3://", 1)
    )


def _rows(batches: Iterator[pa.RecordBatch], chunk_size: int = 256) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield from batch.slice(start, chunk_size).to_pylist()


def _write_bundles(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    frame_bytes: int,
    bundle_bytes: int,
) -> Iterator[pa.RecordBatch]:
    file_system, path = _resolve_bundle_dir(folder)
    file_system.create_dir(path)
    pages = _rows(batches)
    for first_page in pages:
        bundle, entries = f"{uuid4().hex}.warc.zst", []
        with file_system.open_output_stream(
            f"{path}/{bundle}", compression=None
        ) as stream:
            writer = SeekableWriter(stream, frame_bytes)
            for page in chain([first_page], pages):
                record = _format_record(page, date)
                entries.append(
                    (page["record_id"], bundle, *writer.append(record), len(record))
                )
                if (
                    writer.compressed_bytes >= bundle_bytes
                    or len(entries) >= _RECORDS_PER_BUNDLE
                ):
                    break
            writer.finish()
        yield pa.record_batch(list(zip(*entries)), schema=_INDEX_SCHEMA)


def _read_frames(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    file_system, path = _resolve_bundle_dir(folder)
    for bundle, bundle_entries in groupby(_rows(batches), itemgetter("bundle")):
        with file_system.open_input_file(f"{path}/{bundle}") as file:
            reader = SeekableReader(file)
            for frame_index, frame_entries in groupby(
                bundle_entries, itemgetter("frame")
            ):
                frame = reader.frame(frame_index)
                byte_ranges = map(itemgetter("offset", "length"), frame_entries)
                records = [
                    _parse_record(frame[offset : offset + length])
                    for offset, length in byte_ranges
                ]
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _escape_target_uri(url: bytes | None) -> str:
    """Percent-encode whitespace and non-ASCII bytes in the URL to prevent header injection."""
    return quote(url or b"about:blank", safe=string.punctuation)


def _format_record(page: dict, date: str) -> bytes:
    original = page["original"]
    payload = page["payload"]
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    block = http_header + _BLANK_LINE + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(page["url"]),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(page["digest"])).decode(),
        "WARC-Profile": original and _REVISIT_PROFILE,
        "WARC-Refers-To": original and original["record_id"],
        "WARC-Refers-To-Target-URI": original and _escape_target_uri(original["url"]),
        "WARC-Refers-To-Date": original and date,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def _parse_record(record: bytes) -> dict:
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    if not version.startswith("WARC/") or len(body) != int(
        fields["Content-Length"]
    ) + len(_BLANK_LINE):
        raise ValueError("The index does not point at a whole WARC record")
    payload = body[: -len(_BLANK_LINE)].partition(_BLANK_LINE)[2]
    return {
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "refers_to_record": fields.get("WARC-Refers-To"),
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }
