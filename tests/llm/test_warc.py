"""Tests for reading and writing WARC files. Pages are synthetic, and archive corruption is intentional."""

import io
import random
import struct
from base64 import b32encode
from hashlib import sha1

import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from growthledger.llm.queries import warc_round_trip
from growthledger.llm.warc import read_warc, resolve_revisits, write_warc
from growthledger.llm.warc_format import (
    EMPTY_FRAME,
    ArchiveReader,
    decode_archive,
    encode_archive,
    encode_record,
)
from growthledger.operators.small import create_small_df
from growthledger.statements import statement_for
from tests.llm.support import (
    LARGE_INPUT_CONF,
    generate_text,
    run_corpus_sql,
    with_clashing_columns,
)
from tests.support import assert_same_table, collect_sorted_rows, settings

PAGE_SCHEMA = "page_id long, url string, html string"
HEADERS = {
    "WARC-Type": "metadata",
    "WARC-Record-ID": "<urn:test:1>",
    "WARC-Date": "2024-01-01T00:00:00Z",
}
BLOCKS = [generate_text(seed, 100).encode() for seed in range(40)]
RECORDS = [encode_record(HEADERS, block) for block in BLOCKS]
ARCHIVE = encode_archive(RECORDS)


def compute_payload_digest(html):
    return b32encode(sha1(html.encode()).digest()).decode()


def read_in_splits(archive, split_bytes):
    splits = ArchiveReader(io.BytesIO(archive)).stretches(split_bytes)
    return [
        record
        for split in splits
        for record in ArchiveReader(io.BytesIO(archive)).records(*split)
    ]


def test_archive_contains_dictionary_followed_by_one_frame_per_record():
    magic, length = struct.unpack_from("<II", ARCHIVE)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(ARCHIVE[8 : 8 + length])
    )
    remaining = ARCHIVE[8 + length :]
    for record in RECORDS:
        assert (
            zstandard.get_frame_parameters(remaining).dict_id
            == dictionary.dict_id()
            != 0
        )
        decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
        assert decompressor.decompress(remaining) == record
        remaining = decompressor.unused_data
    assert remaining == b""


def test_reads_uncompressed_dictionary_and_frames_without_content_size():
    dictionary = zstandard.train_dictionary(2_000, RECORDS, k=64, d=8)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    dictionary_frame = (
        struct.pack("<II", 0x184D2A5D, len(dictionary.as_bytes()))
        + dictionary.as_bytes()
    )
    archive = dictionary_frame + EMPTY_FRAME.join(map(compressor.compress, RECORDS))
    assert [record.payload for record in decode_archive(archive)] == BLOCKS


@given(
    st.lists(
        st.binary(max_size=50)
        | st.sampled_from([b"\r\n\r\n", RECORDS[0], b"x" * 400_000]),
        max_size=4,
    )
)
def test_round_trip_preserves_arbitrary_blocks(blocks):
    archive = encode_archive([encode_record(HEADERS, block) for block in blocks])
    assert [record.payload for record in decode_archive(archive)] == blocks


@pytest.mark.parametrize(
    ("sound", "damaged", "complaint"),
    [
        (b"WARC/1.1", b"HTTP/1.1", "not a WARC record"),
        (b"WARC-Date", b"WARC-Data", "warc-date is missing"),
        (b"metadata", b"response", "warc-target-uri is missing"),
        (b"WARC-Type:", b"WARC Type", "name: value"),
        (b"Length: 5", b"Length: 6", "Content-Length is 6"),
        (b"Length: 5", b"Length: five", "Content-Length is five"),
        (b"hello\r\n\r\n", b"hello", "two line breaks"),
        (b"hello", b"jello", "warc-block-digest"),
        (
            b"Content-Length",
            b"WARC-Payload-Digest: sha1:AAAA\r\nContent-Length",
            "warc-payload-digest",
        ),
        (b"hello", b"x" * 5_000, "more than 2,000 bytes"),
    ],
)
def test_reports_corrupt_record_and_continues_reading(sound, damaged, complaint):
    record = encode_record(HEADERS, b"hello")
    first, second = decode_archive(
        encode_archive([record.replace(sound, damaged), record]), max_record_bytes=2_000
    )
    assert complaint in first.error and second.payload == b"hello"


@given(st.integers(0, len(ARCHIVE) - 1), st.integers(1, 255))
def test_corrupt_byte_never_yields_incorrect_payload(offset, xor_mask):
    corrupt_archive = (
        ARCHIVE[:offset] + bytes([ARCHIVE[offset] ^ xor_mask]) + ARCHIVE[offset + 1 :]
    )
    assert all(
        record.error or record.payload in BLOCKS
        for record in decode_archive(corrupt_archive)
    )


@given(
    st.integers(0, len(ARCHIVE) - 1),
    st.integers(0, 255),
    st.integers(0, len(ARCHIVE)),
    st.integers(1, 3_000),
)
def test_split_reads_match_full_read_including_errors(
    offset, xor_mask, truncated_bytes, split_bytes
):
    corrupt_archive = (
        ARCHIVE[:offset] + bytes([ARCHIVE[offset] ^ xor_mask]) + ARCHIVE[offset + 1 :]
    )[: len(ARCHIVE) - truncated_bytes]
    assert read_in_splits(corrupt_archive, split_bytes) == list(
        decode_archive(corrupt_archive)
    )


def test_archive_nested_in_payload_is_not_parsed_as_records():
    inner = encode_archive(
        [
            encode_record(HEADERS, random.Random(seed).randbytes(100_000))
            for seed in range(4)
        ]
    )
    outer = zstandard.compress(encode_record(HEADERS, inner))
    assert outer.count(zstandard.FRAME_HEADER) > 1
    assert [record.payload for record in read_in_splits(outer * 2, 1_000)] == [
        inner,
        inner,
    ]


def test_large_archive_is_split_across_tasks(spark, tmp_path):
    (tmp_path / "large #1 at 100%.warc.zst").write_bytes(ARCHIVE)
    (tmp_path / "small.warc.zst").write_bytes(encode_archive(RECORDS[:1]))
    (tmp_path / "empty.warc.zst").touch()
    unsplit_df, split_df = (
        read_warc(spark, str(tmp_path), bytes_per_task=size).drop("headers")
        for size in (1 << 20, 2_000)
    )
    assert (
        collect_sorted_rows(split_df) == collect_sorted_rows(unsplit_df)
        and unsplit_df.count() == 41
    )
    partition_counts = collect_sorted_rows(
        split_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(record_count for _, record_count in partition_counts) <= 15


@pytest.mark.parametrize("bytes_per_task", [1 << 20, 2_000])
def test_truncated_archive_raises_only_in_strict_mode(spark, tmp_path, bytes_per_task):
    (tmp_path / "cut.warc.zst").write_bytes(ARCHIVE[:-9])
    permissive_df = read_warc(
        spark, str(tmp_path), strict=False, bytes_per_task=bytes_per_task
    )
    assert collect_sorted_rows(
        permissive_df.selectExpr("count(payload)", "count(error)")
    ) == [(39, 1)]
    with pytest.raises(PythonException, match="cut off"):
        read_warc(spark, str(tmp_path), bytes_per_task=bytes_per_task).count()


def test_handles_null_empty_duplicate_and_long_pages(spark, tmp_path):
    long_html = "<p>é</p>" * 200_000
    warc_like_html = "\r\n\r\nWARC/1.1\r\n\x00"
    rows = [
        (3, "http://a/", long_html),
        (2, "http://b/\r\nWARC-Type: x", long_html),
        (None, "http://c/", long_html),
    ]
    rows += [(4, None, None), (5, "", ""), *[(6, "http://d/", warc_like_html)] * 3]
    output_dir = str(tmp_path / "archives")
    with settings(spark, LARGE_INPUT_CONF):
        write_warc(
            with_clashing_columns(create_small_df(spark, rows, PAGE_SCHEMA)), output_dir
        )
        records_df = read_warc(spark, output_dir)
        index_df = resolve_revisits(records_df).select(
            "page_id", "record_type", "refers_to", "payload_digest", "url"
        )
        assert collect_sorted_rows(index_df) == [
            (
                2,
                "response",
                None,
                compute_payload_digest(long_html),
                "http://b/%0D%0AWARC-Type:%20x",
            ),
            (3, "revisit", 2, compute_payload_digest(long_html), "http://a/"),
            (4, "response", None, compute_payload_digest(""), "about:blank"),
            (5, "revisit", 4, compute_payload_digest(""), "about:blank"),
            (6, "response", None, compute_payload_digest(warc_like_html), "http://d/"),
            *[(6, "revisit", 6, compute_payload_digest(warc_like_html), "http://d/")]
            * 2,
            (None, "revisit", 2, compute_payload_digest(long_html), "http://c/"),
        ]
        stored_rows = collect_sorted_rows(records_df.select("record_id", "payload"))
    assert len(dict(stored_rows)) == len(rows)
    assert sorted(payload for _, payload in stored_rows if payload) == [
        warc_like_html.encode(),
        long_html.encode(),
    ]


def test_write_respects_min_revisit_bytes_and_archive_size(spark, tmp_path):
    rows = [
        (page_id, "http://a/", "tiny" if page_id % 2 else "not so tiny")
        for page_id in range(40)
    ]
    write_warc(
        create_small_df(spark, rows, PAGE_SCHEMA),
        str(tmp_path / "out"),
        min_revisit_bytes=5,
        archive_bytes=2_000,
    )
    records_df = read_warc(spark, str(tmp_path / "out"))
    assert collect_sorted_rows(records_df.groupBy("record_type").count()) == [
        ("response", 21),
        ("revisit", 19),
    ]
    assert len(list((tmp_path / "out").glob("*.warc.zst"))) >= 10


def test_empty_input_writes_no_records(spark, tmp_path):
    write_warc(create_small_df(spark, [], PAGE_SCHEMA), str(tmp_path / "out"))
    assert resolve_revisits(read_warc(spark, str(tmp_path / "out"))).count() == 0


def test_warc_round_trip_matches_reference_sql(spark, medium_dir):
    assert_same_table(
        warc_round_trip(spark, medium_dir),
        run_corpus_sql(medium_dir, statement_for(warc_round_trip)),
    )
