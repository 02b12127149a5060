"""The binary format of a Zstandard WARC archive: frames (RFC 8878) and records (ISO 28500)."""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import zstandard

# Magic numbers: the first of the sixteen for skippable frames, and the one that marks a dictionary.
SKIPPABLE_MAGIC = 0x184D2A50
DICTIONARY_MAGIC = 0x184D2A5D

_VERSIONS = ("WARC/1.0", "WARC/1.1")
_BLANK_LINE = b"\r\n\r\n"
_FIELD = re.compile(r"([\w!#$%&'*+.^`|~-]+):(.*)", re.ASCII)

# Mandatory header fields and the patterns that their values must match.
_REQUIRED_FIELDS = {
    "warc-type": re.compile(r"\S+"),
    "warc-record-id": re.compile(r"<\S+:\S+>"),
    "warc-date": re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d+)?)?Z)?)?)?"),
    "content-length": re.compile("[0-9]{1,19}"),
}

_SEARCH_BYTES = 1 << 16


class MalformedArchiveError(ValueError):
    """Raised when a frame or the record in it is invalid."""


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record, adding its content length and block digest to the header ``fields``."""
    computed = {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = [
        _VERSIONS[-1],
        *(f"{name}: {value}" for name, value in {**fields, **computed}.items()),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Return the fields, keyed by lower-case name, and the payload without any HTTP header."""
    header, _, rest = record.partition(_BLANK_LINE)
    fields = _parse_header(header.decode(errors="replace"))
    length = int(fields["content-length"])
    if rest[length:] != _BLANK_LINE:
        raise MalformedArchiveError(f"Content-Length {length} does not fit the frame")
    block = rest[:length]
    digest = fields.get("warc-block-digest", "")
    if (
        re.fullmatch("sha1:[A-Z2-7]{32}", digest)
        and digest != f"sha1:{sha1_base32(block)}"
    ):
        raise MalformedArchiveError("the block does not match its digest")
    if fields.get("content-type", "").lower().startswith("application/http"):
        return fields, b"".join(re.split(rb"\r?\n\r?\n", block, maxsplit=1)[1:])
    return fields, block


def read_records(archive: BinaryIO, max_bytes: int) -> Iterator[dict]:
    """Yield each record frame's ``offset`` with its ``headers`` and ``payload``, or an ``error``.

    After corrupt data, reading resumes at the next frame that can be found.
    """
    decoder = zstandard.ZstdDecompressor()
    while magic := archive.read(4):
        offset = archive.tell() - len(magic)
        magic_number = int.from_bytes(magic, "little")
        record = None
        try:
            if magic == zstandard.FRAME_HEADER:
                record = _decompress(decoder, _iter_frame_chunks(archive), max_bytes)
                headers, payload = parse_record(record)
                yield {"offset": offset, "headers": headers, "payload": payload}
            elif magic_number & ~0xF == SKIPPABLE_MAGIC:
                content = _read_skippable_frame(archive, max_bytes)
                if magic_number == DICTIONARY_MAGIC:
                    decoder = _create_decompressor(content, max_bytes)
            else:
                raise MalformedArchiveError("no Zstandard frame starts here")
        except (MalformedArchiveError, zstandard.ZstdError) as error:
            yield {"offset": offset, "error": str(error)}
            if record is None:
                _seek_frame(archive, offset + 1)


def _parse_header(header: str) -> dict[str, str]:
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header).split("\r\n")
    if version not in _VERSIONS:
        raise MalformedArchiveError(f"unknown version {version[:20]!r}")
    fields = {}
    for line in lines:
        if not (field := _FIELD.fullmatch(line)):
            raise MalformedArchiveError(f"bad header line {line[:40]!r}")
        name, value = field[1].lower(), field[2].strip()
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    for name, pattern in _REQUIRED_FIELDS.items():
        if not pattern.fullmatch(fields.get(name, "")):
            raise MalformedArchiveError(f"{name} is missing or malformed")
    return fields


def _create_decompressor(
    dictionary: bytes, max_bytes: int
) -> zstandard.ZstdDecompressor:
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = (
            zstandard.ZstdDecompressor().stream_reader(dictionary).read(max_bytes)
        )
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _iter_frame_chunks(archive: BinaryIO) -> Iterator[bytes]:
    """Yield a frame in chunks of at most one block. Its magic number must already be consumed."""
    header = zstandard.FRAME_HEADER + _read_exact(archive, 1)
    header += _read_exact(archive, zstandard.frame_header_size(header) - len(header))
    yield header
    is_last = False
    while not is_last:
        block_header = _read_exact(archive, 3)
        bits = int.from_bytes(block_header, "little")
        is_last = bits & 1
        is_rle_block = bits >> 1 & 3 == 1
        yield block_header + _read_exact(archive, 1 if is_rle_block else bits >> 3)
    if zstandard.get_frame_parameters(header).has_checksum:
        yield _read_exact(archive, 4)


def _read_skippable_frame(archive: BinaryIO, max_bytes: int) -> bytes:
    size = int.from_bytes(_read_exact(archive, 4), "little")
    if size > max_bytes:
        raise MalformedArchiveError(f"the frame holds more than {max_bytes} bytes")
    return _read_exact(archive, size)


def _decompress(
    decoder: zstandard.ZstdDecompressor, chunks: Iterator[bytes], limit: int
) -> bytes:
    stream = decoder.decompressobj()
    content = bytearray()
    for chunk in chunks:
        content += stream.decompress(chunk)
        if len(content) > limit:
            raise MalformedArchiveError(f"the frame holds more than {limit} bytes")
    return bytes(content)


def _read_exact(archive: BinaryIO, size: int) -> bytes:
    data = archive.read(size)
    if len(data) < size:
        raise MalformedArchiveError("the archive ends inside a frame")
    return data


def _seek_frame(archive: BinaryIO, position: int) -> None:
    """Seek to the next frame magic number at or after ``position``, or to EOF if there is none."""
    while True:
        archive.seek(position)
        buffer = archive.read(_SEARCH_BYTES + len(zstandard.FRAME_HEADER))
        if (index := buffer.find(zstandard.FRAME_HEADER)) >= 0:
            archive.seek(position + index)
        if index >= 0 or len(buffer) <= _SEARCH_BYTES:
            return
        position += _SEARCH_BYTES
