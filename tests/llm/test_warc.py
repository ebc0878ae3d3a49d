from __future__ import annotations

import hashlib
import io

import pyarrow as pa
import pytest
import zstandard
from pyspark.sql.functions import col

from quoteloom.llm import warc
from quoteloom.llm.queries import archived_pages
from quoteloom.llm.seekable import SeekableReader, SeekableWriter
from tests.llm.corpora import to_multiset, frame, generate_text, stored

SCHEMA = "page_id long, url string, html string"
LARGE, SMALL = "é" * 500, "x" * 999
# Synthetic test data, including a URL and a page body that mimic WARC headers.
PAGES = [
    *[
        (page_id, f"http://example.com/{page_id}", LARGE)
        for page_id in (0, 1, 1, 7, 7, None)
    ],
    (10, "http://example.com/a", SMALL),
    (11, "http://example.com/a", SMALL),
    (12, None, None),
    (13, "", ""),
    (
        14,
        "http://example.com/ü\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (15, "http://example.com/long", generate_text(1, 300_000)),
    *[(100 + i, f"http://example.com/p{i}", generate_text(i, 300)) for i in range(40)],
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    warc.write_archive(
        frame(spark, PAGES, SCHEMA),
        f"file:{archive_dir}",
        frame_bytes=5000,
        bundle_bytes=6000,
    )
    return archive_dir


def test_pages_round_trip_and_only_large_duplicates_become_revisits(spark, archive):
    records_df = warc.resolve_revisits(
        warc.read_records(spark, str(archive)), "payload"
    )
    result_df = records_df.select(
        "page_id", col("payload").cast("string"), "record_type", "refers_to"
    )
    expected_revisits = {0: ("revisit", 7), 1: ("revisit", 7)}
    assert to_multiset(result_df) == to_multiset(
        (i, html or "", *expected_revisits.get(i, ("response", None)))
        for i, _, html in PAGES
    )


def test_bundles_are_valid_zstandard_and_index_locates_records(spark, archive):
    index = warc.read_index(spark, str(archive)).collect()
    assert len({row.bundle for row in index}) > 3 and any(
        row.frame and row.offset for row in index
    )
    for row in index:
        content = (archive / "bundles" / row.bundle).read_bytes()
        record = SeekableReader(pa.BufferReader(content)).frame(row.frame)[
            row.offset : row.offset + row.length
        ]
        assert (
            record.startswith(b"WARC/1.1\r\n")
            and f"WARC-Record-ID: {row.record_id}\r\n".encode() in record
        )
        assert (
            record
            in zstandard.ZstdDecompressor()
            .stream_reader(content, read_across_frames=True)
            .read()
        )


def test_lookup_by_record_id_ignores_partially_written_bundle(spark, archive):
    (archive / "bundles" / "unfinished.warc.zst").write_bytes(b"cut off")
    lookup_df = warc.read_records(spark, str(archive)).filter("page_id = 120")
    assert to_multiset(
        warc.read_records(spark, str(archive), lookup_df).select("payload")
    ) == to_multiset([(generate_text(20, 300).encode(),)])


def test_corrupt_frame_does_not_affect_other_frames():
    stream = io.BytesIO()
    writer = SeekableWriter(stream, frame_bytes=4)
    assert [writer.append(record) for record in (b"abc", b"def", b"g")] == [
        (0, 0),
        (0, 3),
        (1, 0),
    ]
    writer.finish()
    reader = SeekableReader(pa.BufferReader(stream.getvalue().replace(b"abc", b"xyz")))
    assert reader.frame(1) == b"g"
    with pytest.raises(zstandard.ZstdError):
        reader.frame(0)
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(pa.BufferReader(stream.getvalue()[:-1]))


def test_empty_input_produces_empty_archive(spark, tmp_path):
    warc.write_archive(frame(spark, [], SCHEMA), str(tmp_path))
    assert warc.read_records(spark, str(tmp_path)).collect() == []


def test_archived_pages_match_source_sizes_and_digests(spark, sample_dir):
    pages = [
        (page_id, html.encode())
        for page_id, html in stored(sample_dir, "pages", "page_id", "html")
    ]
    result_df = archived_pages(spark, sample_dir).select(
        "page_id", "payload_bytes", "payload_digest"
    )
    assert to_multiset(result_df) == to_multiset(
        (page_id, len(html), hashlib.sha1(html).hexdigest()) for page_id, html in pages
    )
