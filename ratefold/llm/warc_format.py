"""Encode and decode WARC records (ISO 28500), uncompressed or as one gzip member per record."""

import re
import zlib
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = 16 + zlib.MAX_WBITS
BLANK_LINE = b"\r\n\r\n"
READ_BYTES = 1 << 12

HEADER_PATTERN = re.compile(rb"WARC/1\.\d\r\n(?:(?:[^\s:]++:|[ \t])[^\r\n]*+\r\n)*+")
UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")


@dataclass(frozen=True)
class Record:
    """A parsed WARC record. Header names are lowercased."""

    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block, with the HTTP headers stripped if it is an HTTP message."""
        if self.headers.get("content-type", "").startswith("application/http"):
            return self.block.partition(BLANK_LINE)[2]
        return self.block


def encode_record(
    headers: Mapping[str, str | None], block: bytes, compress: bool
) -> bytes:
    """Serialize a WARC record, omitting headers whose value is None."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_bytes = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}"]
    ).encode()
    record = header_bytes + BLANK_LINE + block + BLANK_LINE
    return zlib.compress(record, 1, GZIP_WBITS) if compress else record


def escape_header_value(value: str | None) -> str | None:
    """Percent-encode characters that could terminate a header line or be stripped from it."""
    return value and UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), value)


def decode_records(data: bytes) -> Iterator[Record]:
    """Parse an uncompressed record, or a gzip member containing one or more records."""
    if data.startswith(GZIP_MAGIC):
        data = zlib.decompress(data, GZIP_WBITS)
    position = 0
    while position < len(data):
        header_match = HEADER_PATTERN.match(data, position)
        headers = _parse_headers(header_match[0]) if header_match else {}
        if (length := _parse_content_length(headers)) is None:
            raise ValueError(
                "A gzip member holds something other than whole WARC records"
            )
        start = header_match.end() + 2
        yield Record(headers, data[start : start + length])
        position = start + length + len(BLANK_LINE)


class ByteRange:
    """A buffered byte range of a WARC file. Reads past the buffer fall back to the file."""

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self._file, self._size = file, file.size()
        self._start, self._end = start, end
        self._data = file.read_at(min(end + READ_BYTES, self._size) - start, start)
        self._compressed = file.read_at(len(GZIP_MAGIC), 0) == GZIP_MAGIC

    def read(self, offset: int, length: int) -> bytes:
        length = min(length, self._size - offset)
        buffer_offset = offset - self._start
        if length <= 0:
            return b""
        if buffer_offset + length <= len(self._data):
            return self._data[buffer_offset : buffer_offset + length]
        return self._file.read_at(length, offset)

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of each candidate record that starts in this range."""
        magic = GZIP_MAGIC if self._compressed else PLAIN_MAGIC
        find_end = self._member_end if self._compressed else self._record_end
        position = -1
        while (
            0
            <= (position := self._data.find(magic, position + 1))
            < self._end - self._start
        ):
            if (successor := find_end(self._start + position)) is not None:
                yield self._start + position, successor

    def _record_end(self, offset: int) -> int | None:
        read_size = READ_BYTES
        while header_match := HEADER_PATTERN.match(
            data := self.read(offset, read_size)
        ):
            if len(data) < read_size or b"\n" in data[header_match.end() :]:
                break
            read_size *= 4
        if not header_match or not data.startswith(b"\r\n", header_match.end()):
            return None
        if (length := _parse_content_length(_parse_headers(header_match[0]))) is None:
            return None
        block_end = offset + header_match.end() + 2 + length
        is_terminated = self.read(block_end, len(BLANK_LINE)) == BLANK_LINE
        return block_end + len(BLANK_LINE) if is_terminated else None

    def _member_end(self, offset: int) -> int | None:
        decompressor = zlib.decompressobj(GZIP_WBITS)
        prefix = b""
        read_size = READ_BYTES
        while not decompressor.eof and PLAIN_MAGIC.startswith(prefix):
            if not (data := self.read(offset, read_size)):
                return None
            try:
                prefix += decompressor.decompress(data)[
                    : len(PLAIN_MAGIC) - len(prefix)
                ]
            except zlib.error:
                return None
            offset = offset + len(data)
            read_size = min(2 * read_size, 16 * READ_BYTES)
        return offset - len(decompressor.unused_data) if prefix == PLAIN_MAGIC else None


@contextmanager
def open_stretch(uri: str, start: int, end: int) -> Iterator[ByteRange]:
    filesystem, path = resolve_filesystem(uri)
    with filesystem.open_input_file(path) as file:
        yield ByteRange(file, start, end)


def resolve_filesystem(hadoop_path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified, unescaped Hadoop path."""
    return fs.FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", hadoop_path), safe=":/@")
    )


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace"))
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:-1])
    return {name.lower(): value.strip(" \t") for name, _, value in fields}


def _parse_content_length(headers: Mapping[str, str]) -> int | None:
    digits = headers.get("content-length", "")
    return (
        int(digits)
        if digits.isascii() and digits.isdigit() and len(digits) < 19
        else None
    )
