"""Encode and decode `.warc.zst` files: a dictionary frame followed by one Zstandard frame per WARC 1.1 record."""

import base64
import hashlib
import io
import re
import struct
from collections.abc import Iterator, Mapping, Sequence
from contextlib import suppress
from typing import BinaryIO, NamedTuple

import zstandard

# Zstandard magic numbers for skippable frames, and the one that WARC reserves for the dictionary.
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D

# Header fields that the WARC standard requires for all records and for specific record types.
MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
FIELDS_BY_TYPE = {
    "request": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "response": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}

MAX_RECORD_BYTES = 1 << 30
MAX_DICTIONARY_BYTES = 8 << 20

_SKIPPABLE_HEADER = struct.Struct("<II")
_MAX_FRAME_HEADER_BYTES = 18
_BLANK_LINE = b"\r\n\r\n"
_HEADER_FIELD_PATTERN = re.compile(r"([!-9;-~]+):(.*)")

# Readers skip this frame. Its bytes happen to be valid ASCII.
EMPTY_FRAME = _SKIPPABLE_HEADER.pack(SKIPPABLE_MAGICS[0], 0)


class CorruptArchiveError(ValueError):
    """Raised when an archive or one of its records is malformed."""


class Record(NamedTuple):
    """A record at frame `offset`, with either its `headers` (keyed by lowercase name) and `payload`, or an `error`."""

    offset: int
    headers: dict[str, str] | None = None
    payload: bytes | None = None
    error: str | None = None


def base32(digest: bytes) -> str:
    """Encode a digest in base32, as used in WARC headers."""
    return base64.b32encode(digest).decode()


def encode_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record, omitting null `headers` and adding the length and digest of `block`."""
    fields = {
        **headers,
        "WARC-Block-Digest": f"sha1:{base32(hashlib.sha1(block).digest())}",
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header_text = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])


def encode_archive(records: Sequence[bytes], dictionary_bytes: int = 64 << 10) -> bytes:
    """Compress each record into its own frame, using a shared dictionary if there are enough records to train one."""
    samples = [record[: 8 << 10] for record in records[:: len(records) // 256 + 1]]
    try:
        size = min(dictionary_bytes, sum(map(len, samples)) // 10)
        dictionary = zstandard.train_dictionary(size, samples, k=256, d=8)
    except zstandard.ZstdError:
        dictionary, frames = None, []
    else:
        compressed_dict = zstandard.ZstdCompressor(write_checksum=True).compress(
            dictionary.as_bytes()
        )
        frames = [
            _SKIPPABLE_HEADER.pack(DICTIONARY_MAGIC, len(compressed_dict)),
            compressed_dict,
        ]
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    return b"".join([*frames, *map(compressor.compress, records)])


def decode_archive(
    archive: bytes, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[Record]:
    """Decode all records of an in-memory archive. See `ArchiveReader.records`."""
    return ArchiveReader(io.BytesIO(archive), max_record_bytes).records(0, len(archive))


class ArchiveReader:
    """Reads byte ranges of an archive from a seekable stream, keeping one frame in memory at a time."""

    def __init__(self, stream: BinaryIO, max_record_bytes: int = MAX_RECORD_BYTES):
        self._stream = stream
        self._max_record_bytes = max_record_bytes
        self._size = stream.seek(0, io.SEEK_END)

    def records(self, start: int, end: int) -> Iterator[Record]:
        """Validate and yield each record between two frame boundaries.

        A corrupt record is yielded as an error and reading continues. A corrupt dictionary or frame
        structure yields one final error and stops the read.
        """
        try:
            decompressor = self._decompressor()
            while start < end:
                magic, frame_end = self._frame_at(start)
                if magic not in SKIPPABLE_MAGICS:
                    yield self._record(start, frame_end, decompressor)
                start = frame_end
        except (CorruptArchiveError, zstandard.ZstdError) as error:
            yield Record(start, error=f"the rest of the archive is unreadable: {error}")

    def stretches(self, split_bytes: int) -> Iterator[tuple[int, int]]:
        """Yield frame-aligned (start, end) splits of about `split_bytes`. The last includes any unreadable remainder.

        Frames are scanned sequentially from the start, because their magic number can also occur in payloads.
        """
        start = end = 0
        with suppress(CorruptArchiveError, zstandard.ZstdError):
            self._decompressor()
            while end < self._size:
                if end - start >= split_bytes:
                    yield start, end
                    start = end
                _, end = self._frame_at(end)
        yield start, self._size

    def _record(
        self, start: int, end: int, decompressor: zstandard.ZstdDecompressor
    ) -> Record:
        try:
            frame = self._read_at_most(start, end, self._max_record_bytes)
            return Record(
                start,
                *_decode_record(
                    _decompress(frame, decompressor, self._max_record_bytes)
                ),
            )
        except (CorruptArchiveError, zstandard.ZstdError) as error:
            return Record(start, error=str(error))

    def _decompressor(self) -> zstandard.ZstdDecompressor:
        """Create a decompressor, using the dictionary in the leading skippable frame if present."""
        if int.from_bytes(self._read(0, 4), "little") != DICTIONARY_MAGIC:
            return zstandard.ZstdDecompressor()
        _, end = self._frame_at(0)
        dictionary = self._read_at_most(
            _SKIPPABLE_HEADER.size, end, MAX_DICTIONARY_BYTES
        )
        if dictionary.startswith(zstandard.FRAME_HEADER):
            dictionary = _decompress(
                dictionary, zstandard.ZstdDecompressor(), MAX_DICTIONARY_BYTES
            )
        return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))

    def _frame_at(self, start: int) -> tuple[int, int]:
        """Return a frame's magic number and end offset, reading its block headers without decompressing it."""
        frame_header = self._read(start, _MAX_FRAME_HEADER_BYTES)
        magic = int.from_bytes(frame_header[:4], "little")
        if magic == DICTIONARY_MAGIC and start:
            raise CorruptArchiveError("a dictionary frame must come first")
        if magic in SKIPPABLE_MAGICS:
            end = (
                start
                + _SKIPPABLE_HEADER.size
                + int.from_bytes(frame_header[4:8], "little")
            )
        elif frame_header.startswith(zstandard.FRAME_HEADER):
            end = start + zstandard.frame_header_size(frame_header)
            is_last_block = False
            while not is_last_block and end <= self._size:
                block_header = int.from_bytes(self._read(end, 3), "little")
                is_last_block = block_header & 1
                is_rle_block = (block_header >> 1) & 3 == 1
                end += 3 + (1 if is_rle_block else block_header >> 3)
            end += 4 * zstandard.get_frame_parameters(frame_header).has_checksum
        else:
            raise CorruptArchiveError("not a Zstandard frame")
        if end > self._size:
            raise CorruptArchiveError("the frame is cut off")
        return magic, end

    def _read_at_most(self, start: int, end: int, limit: int) -> bytes:
        _check_size(end - start, limit)
        return self._read(start, end - start)

    def _read(self, start: int, length: int) -> bytes:
        self._stream.seek(start)
        return self._stream.read(length)


def _check_size(size: int, limit: int) -> None:
    if size > limit:
        raise CorruptArchiveError(f"the frame holds more than {limit:,} bytes")


def _decompress(
    frame: bytes, decompressor: zstandard.ZstdDecompressor, limit: int
) -> bytes:
    _check_size(zstandard.frame_content_size(frame), limit)
    return decompressor.decompress(frame, max_output_size=limit)


def _decode_record(record: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, _, body = record.partition(_BLANK_LINE)
    headers = _decode_headers(raw_headers.decode(errors="replace"))
    if not body.endswith(_BLANK_LINE):
        raise CorruptArchiveError("the record doesn't end in two line breaks")
    block = body[: -len(_BLANK_LINE)]
    if not re.fullmatch("[0-9]{1,20}", headers["content-length"]) or int(
        headers["content-length"]
    ) != len(block):
        raise CorruptArchiveError(
            f"Content-Length is {headers['content-length']}, but the block has {len(block)} bytes"
        )
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    _check_digest(headers, "warc-block-digest", block)
    # Revisit, truncated and segmented records lack the full payload, so their payload digest can't be verified.
    if headers["warc-type"] != "revisit" and headers.keys().isdisjoint(
        ["warc-truncated", "warc-segment-number"]
    ):
        _check_digest(headers, "warc-payload-digest", payload)
    return headers, payload


def _decode_headers(header_text: str) -> dict[str, str]:
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header_text).split("\r\n")
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise CorruptArchiveError(f"not a WARC record: it starts with {version[:20]!r}")
    fields = [_HEADER_FIELD_PATTERN.fullmatch(line) for line in lines]
    if not all(fields):
        raise CorruptArchiveError("a header line is not of the form 'name: value'")
    headers = {field[1].lower(): field[2].strip(" \t") for field in fields}
    for name in MANDATORY_FIELDS + FIELDS_BY_TYPE.get(headers.get("warc-type"), ()):
        if not headers.get(name):
            raise CorruptArchiveError(f"the header {name} is missing")
    return headers


def _check_digest(headers: Mapping[str, str], name: str, content: bytes) -> None:
    algorithm, _, expected = headers.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if expected.rstrip("=") not in (
            digest.hex(),
            base32(digest).lower().rstrip("="),
        ):
            raise CorruptArchiveError(f"{name} doesn't match the content")
