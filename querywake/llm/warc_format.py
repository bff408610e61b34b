"""The ``.warc.zst`` file format: an optional dictionary in a skippable frame, then one Zstandard frame per record.

See WARC 1.1 (ISO 28500), its Zstandard compression format, and RFC 8878 for the frame layout.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import BinaryIO

import zstandard

_FRAME_MAGIC = 0xFD2FB528
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
_MAX_DICTIONARY_BYTES = 32 << 20

_VERSIONS = (b"WARC/1.0", b"WARC/1.1")
_TERMINATOR = b"\r\n\r\n"
# Header fields required in every record, and the patterns their values must match.
_MANDATORY_FIELDS = {
    "warc-type": re.compile(r"\S+"),
    "warc-record-id": re.compile(r"<\S+:\S+>"),
    "warc-date": re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?"),
    "content-length": re.compile(r"[0-9]{1,18}"),
}
_TYPES_WITH_TARGET_URI = (
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
)
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class WarcError(ValueError):
    """Raised when an archive or record is malformed."""


@dataclass(frozen=True)
class WarcRecord:
    """A record decoded from the frame of ``length`` bytes at ``offset``.

    Holds either the header ``fields``, keyed by lowercase name, and the content ``block``, or an ``error``.
    """

    offset: int
    length: int
    fields: Mapping[str, str] = field(default_factory=dict)
    block: bytes | None = None
    error: str | None = None

    @property
    def payload(self) -> bytes | None:
        """The content block with any HTTP headers stripped. Transfer and content encodings are not decoded."""
        if self.block and self.fields.get("content-type", "").lower().startswith(
            "application/http"
        ):
            separator = re.search(rb"\r?\n\r?\n", self.block)
            return self.block[separator.end() :] if separator else b""
        return self.block


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items()),
        f"Content-Length: {len(block)}",
    ]
    return b"".join(["\r\n".join(lines).encode(), _TERMINATOR, block, _TERMINATOR])


def start_archive(
    stream: BinaryIO, samples: Sequence[bytes], dictionary_bytes: int
) -> zstandard.ZstdCompressor:
    """Write a dictionary trained on ``samples``, if there are enough of them, and return the record compressor."""
    try:
        dictionary = zstandard.train_dictionary(
            dictionary_bytes, list(samples), k=256, d=8, f=16
        )
    except zstandard.ZstdError:
        return zstandard.ZstdCompressor(write_checksum=True)
    compressed_dict = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    stream.write(
        struct.pack("<II", _DICTIONARY_FRAME_MAGIC, len(compressed_dict))
        + compressed_dict
    )
    return zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)


def read_records(stream: BinaryIO, max_record_bytes: int) -> Iterator[WarcRecord]:
    """Stream the records of an archive, holding one in memory at a time.

    Reading continues after an invalid record, since frame boundaries can be found without decompressing. If the
    framing itself is corrupt, a final error record is yielded and reading stops.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while magic_bytes := stream.read(4):
            magic = int.from_bytes(magic_bytes, "little")
            if magic in _SKIPPABLE_MAGICS:
                size = int.from_bytes(_read_exactly(stream, 4), "little")
                if size > max(max_record_bytes, _MAX_DICTIONARY_BYTES):
                    raise WarcError("a skippable frame is too large")
                content = _read_exactly(stream, size)
                if magic == _DICTIONARY_FRAME_MAGIC:
                    decompressor = _create_decompressor(content)
                offset += 8 + size
            elif magic == _FRAME_MAGIC:
                frame = _read_frame(stream, magic_bytes, max_record_bytes)
                yield _decode_frame(frame, offset, decompressor, max_record_bytes)
                offset += len(frame)
            else:
                raise WarcError("no Zstandard frame begins here")
    except (WarcError, zstandard.ZstdError) as error:
        yield WarcRecord(offset, 0, error=str(error))


def parse_record(content: bytes) -> tuple[dict[str, str], bytes]:
    """Parse and validate exactly one record, returning its fields and block. Repeated fields are comma-joined."""
    header, separator, body = content.partition(_TERMINATOR)
    version, *lines = re.sub(rb"\r\n[ \t]+", b" ", header).split(b"\r\n")
    if version not in _VERSIONS or not separator:
        raise WarcError("the record has no WARC/1.0 or WARC/1.1 header")
    fields: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.decode(errors="replace").partition(":")
        if not colon or not name or " " in name:
            raise WarcError(f"the header line {line[:40]!r} is malformed")
        name, value = name.lower(), value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value

    for name, pattern in _MANDATORY_FIELDS.items():
        if not pattern.fullmatch(fields.get(name, "")):
            raise WarcError(f"the field {name} is missing, repeated or malformed")
    if fields["warc-type"] in _TYPES_WITH_TARGET_URI and not fields.get(
        "warc-target-uri"
    ):
        raise WarcError("the field warc-target-uri is missing")
    length = int(fields["content-length"])
    if body[length:] != _TERMINATOR:
        raise WarcError(f"the record does not end after its content-length of {length}")
    _verify_digest(body[:length], fields.get("warc-block-digest", ""))
    return fields, body[:length]


def _decode_frame(
    frame: bytes, offset: int, decompressor: zstandard.ZstdDecompressor, limit: int
) -> WarcRecord:
    try:
        return WarcRecord(
            offset, len(frame), *parse_record(_decompress(decompressor, frame, limit))
        )
    except (WarcError, zstandard.ZstdError) as error:
        return WarcRecord(offset, len(frame), error=str(error))


def _create_decompressor(dict_data: bytes) -> zstandard.ZstdDecompressor:
    if int.from_bytes(dict_data[:4], "little") == _FRAME_MAGIC:
        dict_data = _decompress(
            zstandard.ZstdDecompressor(), dict_data, _MAX_DICTIONARY_BYTES
        )
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dict_data)
    )


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, limit: int
) -> bytes:
    if zstandard.frame_content_size(frame) > limit:
        raise WarcError(f"the frame holds more than {limit} bytes")
    return decompressor.decompress(frame, max_output_size=limit)


def _read_frame(stream: BinaryIO, magic_bytes: bytes, limit: int) -> bytes:
    """Read one compressed frame, using its block headers to find where it ends."""
    frame = bytearray(magic_bytes + _read_exactly(stream, 1))
    has_checksum, is_last_block = frame[4] & 4, False
    frame += _read_exactly(
        stream, zstandard.frame_header_size(bytes(frame)) - len(frame)
    )
    while not is_last_block:
        frame += _read_exactly(stream, 3)
        block_header = int.from_bytes(frame[-3:], "little")
        is_last_block = block_header & 1
        is_rle_block = block_header >> 1 & 3 == 1
        frame += _read_exactly(stream, 1 if is_rle_block else block_header >> 3)
        if len(frame) > 2 * limit:
            raise WarcError(f"the frame holds more than {limit} bytes")
    return bytes(frame + _read_exactly(stream, 4 if has_checksum else 0))


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    data = stream.read(size)
    if len(data) < size:
        raise WarcError("the file ends inside a frame")
    return data


def _verify_digest(block: bytes, digest_header: str) -> None:
    algorithm, _, expected = digest_header.lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, block).digest()
        if expected != digest.hex() and expected.rstrip("=") != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise WarcError("the block does not match its digest")
