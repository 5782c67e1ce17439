"""Write web pages to Zstandard WARC archives with payload deduplication, and read archives into a DataFrame."""

import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, isnull, length, lit, sha1, struct

from growthledger.llm import warc_format
from growthledger.llm.rows import chunk_by_size, map_rows, repeat_rows, sanitize_text
from growthledger.llm.warc_format import (
    ArchiveReader,
    CorruptArchiveError,
    Record,
    base32,
)
from growthledger.operators.skew import join_lookup
from growthledger.storage.folders import Folder, materialize

EXTENSION = ".warc.zst"

# The standard WARC profile URI for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Object stores implement rename as a copy, so renaming archives sequentially would be too slow.
_RENAME_THREADS = 32

_READ_AHEAD_BYTES = 8 << 20

_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_SPLIT_SCHEMA = "path string, start long, end long"
_RECORD_SCHEMA = "archive string, offset long, headers map<string, string>, payload binary, error string, digest string"


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = 32 << 20,
) -> None:
    """Write one WARC record per (`page_id`, `url`, `html`) row, in archives of about `archive_bytes`.

    `output_dir` must not exist. Payloads of at least `min_revisit_bytes` are deduplicated: the row
    with the smallest id (nulls last, ties broken by url) becomes a response record, and the rest,
    including duplicate rows, become revisit records that refer to it.

    Null html is written as an empty payload, and an oversized page gets its own archive. A missing
    url becomes `about:blank`, and spaces and control characters in a url are percent-encoded. Other
    columns are ignored. Empty input produces no records.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = _build_captures(pages, min_revisit_bytes).select(
        "page", "copy", "original", "digest", "size", "payload"
    )
    archives = map_rows(
        captures, partial(_encode_archives, date, archive_bytes), "archive binary"
    )
    # Spark's text writer preserves raw bytes, supports every file system, and discards output from failed tasks.
    # It requires a line separator, so use an empty skippable frame that readers ignore.
    writer = archives.select(col("archive").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(
        output_dir, compression="none", lineSep=warc_format.EMPTY_FRAME.decode()
    )
    _rename_part_files(Folder(pages.sparkSession, output_dir))


def _rename_part_files(output_dir: Folder) -> None:
    def rename_batch(names: list[str]) -> None:
        for name in names:
            output_dir.move(name, name.removesuffix(".txt") + EXTENSION)

    file_names = output_dir.names_in(".")
    with ThreadPoolExecutor(_RENAME_THREADS) as pool:
        list(
            pool.map(
                rename_batch,
                (file_names[i::_RENAME_THREADS] for i in range(_RENAME_THREADS)),
            )
        )


def _build_captures(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return one row per record: responses with their `payload`, and revisits with their `original` page.

    Identical payloads are deduplicated map-side before the shuffle, and revisit rows omit the payload.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    page_id = col("page_id").cast("long").alias("page_id")
    page = struct(
        isnull("page_id").alias("nameless"), page_id, sanitize_text("url").alias("url")
    )
    payloads = pages.select(
        page.alias("page"), payload.alias("payload"), length(payload).alias("size")
    )
    hashed = payloads.withColumn("digest", sha1("payload"))
    dedup_candidates = hashed.filter(col("size") >= min_revisit_bytes)

    originals = dedup_candidates.groupBy("digest", "size").agg(
        F.min(struct("page", "payload")).alias("first")
    )
    responses = originals.select("digest", "size", "first.*", lit(0).alias("copy"))
    page_counts = materialize(
        dedup_candidates.groupBy("digest", "size", "page").count()
    )
    digest_groups = page_counts.groupBy("digest").agg(
        F.min("page").alias("original"), F.sum("count").alias("rows")
    )
    duplicates = join_lookup(
        page_counts,
        materialize(digest_groups.filter("rows > 1").drop("rows")),
        "digest",
    )
    revisits = repeat_rows(duplicates, "count", "copy").filter(
        "page != original OR copy > 0"
    )
    captures = responses.unionByName(revisits, allowMissingColumns=True)
    if min_revisit_bytes <= 0:
        return captures
    small_payloads = (
        hashed.filter(col("size") < min_revisit_bytes).groupBy(hashed.columns).count()
    )
    return captures.unionByName(
        repeat_rows(small_payloads, "count", "copy"), allowMissingColumns=True
    )


def _encode_archives(
    date: str, archive_bytes: int, captures: Iterator[tuple]
) -> Iterator[tuple[bytes]]:
    for records in chunk_by_size(
        (_record(date, *capture) for capture in captures), len, archive_bytes
    ):
        yield (warc_format.encode_archive(records),)


def _record(
    date: str,
    page: dict,
    copy_index: int,
    original: dict | None,
    digest: str,
    size: int,
    payload: bytes | None,
) -> bytes:
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, copy_index, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{base32(bytes.fromhex(digest))}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original:
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(original, 0, digest)
        headers["WARC-Refers-To-Target-URI"] = _target_uri(original)
        headers["WARC-Refers-To-Date"] = date
    return warc_format.encode_record(
        headers, _HTTP_HEADER_TEMPLATE % size + (payload or b"")
    )


def _record_id(page: dict, copy_index: int, digest: str) -> str:
    """Return a deterministic record id, so revisits can reference their response and task retries are idempotent."""
    name = f"{page['page_id']} {copy_index} {digest} {page['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page: dict) -> str:
    return (
        re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"])
        or "about:blank"
    )


def read_warc(
    spark: SparkSession, path: str, strict: bool = True, bytes_per_task: int = 128 << 20
) -> DataFrame:
    """Read the `.warc.zst` files at `path` into one row per record, validating headers, length and digests.

    The columns are `archive`, `offset`, `record_type`, `record_id`, `page_id`, `url`, `refers_to`
    (a record id), all `headers`, the `payload` stored in the record, its `payload_digest` (base32
    SHA-1, computed from those bytes) and `error`. Corrupt data fails the job if `strict`; otherwise it
    produces a row with only `archive`, `offset` and `error`. An empty file or directory produces no rows.

    Each task holds at most `bytes_per_task` compressed bytes of an archive and decompresses one record
    at a time. Larger archives are split at frame boundaries across several tasks. Spark can only read
    whole files, so those tasks use `pyarrow.fs`, which must also have access to the path.
    """
    if bytes_per_task < 1:
        raise ValueError("a task must read at least one byte")
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{EXTENSION}")
        .load(path)
    )
    is_large = col("length") > bytes_per_task
    records = map_rows(
        files.filter(~is_large).select("path", "content"),
        partial(_read_files, strict),
        _RECORD_SCHEMA,
    )
    large_files = files.filter(is_large)
    if num_tasks := large_files.agg(
        F.sum(ceil(col("length") / bytes_per_task))
    ).first()[0]:
        splits = map_rows(
            large_files.select("path"),
            partial(_plan_splits, bytes_per_task),
            _SPLIT_SCHEMA,
        )
        # Without an explicit partition count, AQE would coalesce these few small rows into one partition.
        records = records.union(
            map_rows(
                splits.repartition(num_tasks),
                partial(_read_splits, strict),
                _RECORD_SCHEMA,
            )
        )
    headers = col("headers")
    return records.select(
        "archive",
        "offset",
        headers["warc-type"].alias("record_type"),
        headers["warc-record-id"].alias("record_id"),
        headers["page-id"].try_cast("long").alias("page_id"),
        headers["warc-target-uri"].alias("url"),
        headers["warc-refers-to"].alias("refers_to"),
        "headers",
        "payload",
        col("digest").alias("payload_digest"),
        "error",
    )


def _read_files(strict: bool, files: Iterator[tuple[str, bytes]]) -> Iterator[tuple]:
    for path, content in files:
        yield from _records_to_rows(path, warc_format.decode_archive(content), strict)


def _plan_splits(
    stretch_bytes: int, files: Iterator[tuple[str]]
) -> Iterator[tuple[str, int, int]]:
    for (path,) in files:
        with _open(path) as stream:
            yield from (
                (path, *split)
                for split in ArchiveReader(stream).stretches(stretch_bytes)
            )


def _read_splits(
    strict: bool, stretches: Iterator[tuple[str, int, int]]
) -> Iterator[tuple]:
    for path, start, end in stretches:
        with _open(path) as stream:
            yield from _records_to_rows(
                path, ArchiveReader(stream).records(start, end), strict
            )


def _open(path: str) -> io.BufferedReader:
    """Open a Hadoop-style path, which is not percent-encoded and may use the s3a or s3n scheme."""
    filesystem, file_path = FileSystem.from_uri(
        re.sub("^s3[an]:", "s3:", quote(path, safe="/:@"))
    )
    return io.BufferedReader(filesystem.open_input_file(file_path), _READ_AHEAD_BYTES)


def _records_to_rows(
    path: str, records: Iterator[Record], strict: bool
) -> Iterator[tuple]:
    for record in records:
        if record.error and strict:
            raise CorruptArchiveError(f"{path} at byte {record.offset}: {record.error}")
        yield path, *record, (
            None if record.error else base32(hashlib.sha1(record.payload).digest())
        )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Build an index of the responses and revisits from `read_warc`, resolving each revisit to its response.

    Each row has the record's `page_id`, `url` and `record_type`; the `payload_bytes`, `payload_digest`,
    `archive` and `offset` of the full payload; and, for a revisit, the original page id in `refers_to`.
    The last five columns are null for a revisit whose response is missing from `records`.
    """
    payload_cols = ["payload_bytes", "payload_digest", "archive", "offset"]
    with_size = records.withColumn("payload_bytes", length("payload").cast("long"))
    index = materialize(
        with_size.select(
            "page_id", "url", "record_type", "record_id", "refers_to", *payload_cols
        )
    )
    responses = index.filter("record_type = 'response'")
    revisits = index.filter("record_type = 'revisit'")
    matched = responses.join(
        revisits.select(col("refers_to").alias("record_id")).distinct(),
        "record_id",
        "left_semi",
    )
    targets = matched.groupBy("record_id").agg(
        F.min(struct(*payload_cols, "page_id")).alias("response")
    )
    resolved = join_lookup(
        revisits,
        materialize(targets.toDF("refers_to", "response")),
        "refers_to",
        "left",
    )
    originals = responses.select(
        "page_id",
        "url",
        "record_type",
        *payload_cols,
        lit(None).cast("long").alias("refers_to"),
    )
    return originals.union(
        resolved.select("page_id", "url", "record_type", "response.*")
    )
