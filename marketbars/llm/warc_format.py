"""WARC 1.1 record serialization and Zstandard framing for ``.warc.zst`` files.

A file starts with a skippable frame containing the compression dictionary. Each record follows in
a separate frame, so it can be read from its offset without decompressing earlier records.
"""

import struct
from collections.abc import Iterator, Mapping

import zstandard

# Magic numbers for the dictionary frame and for the start of the skippable frame range.
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_SKIPPABLE_FRAME_MAGIC = 0x184D2A50
_FRAME_HEADER_FORMAT = "<II"
_FRAME_HEADER_BYTES = struct.calcsize(_FRAME_HEADER_FORMAT)
_HEADER_TERMINATOR = b"\r\n\r\n"
_READ_BYTES = 16 * 1024


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    header = "\r\n".join(("WARC/1.1", *lines, f"Content-Length: {len(block)}"))
    return header.encode() + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its header fields, keyed by lowercase name, and its content block."""
    header, _, body = record.partition(_HEADER_TERMINATOR)
    version, *lines = header.decode(errors="replace").split("\r\n")
    pairs = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip() for name, _, value in pairs}
    length = int(fields.get("content-length", -1))
    if not version.startswith("WARC/") or body[length:] != _HEADER_TERMINATOR:
        raise ValueError("A frame does not hold one whole WARC record")
    return fields, body[:length]


def build_http_header(payload_bytes: int) -> bytes:
    """Build the HTTP status line and response headers for an HTML payload."""
    lines = (
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {payload_bytes}",
    )
    return "\r\n".join(lines).encode() + _HEADER_TERMINATOR


def extract_http_payload(block: bytes) -> bytes:
    """Return the body of an HTTP message."""
    return block.partition(_HEADER_TERMINATOR)[2]


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build a file's leading skippable frame, which contains the compressed dictionary."""
    content = zstandard.compress(dictionary)
    return (
        struct.pack(_FRAME_HEADER_FORMAT, _DICTIONARY_FRAME_MAGIC, len(content))
        + content
    )


def read_frames(archive: memoryview) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and decompressed content of each record frame."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        if offset + _FRAME_HEADER_BYTES > len(archive):
            raise ValueError("The archive ends inside a frame")
        magic, size = struct.unpack_from(_FRAME_HEADER_FORMAT, archive, offset)
        if magic & ~0xF == _SKIPPABLE_FRAME_MAGIC:
            offset += _FRAME_HEADER_BYTES + size
            if magic == _DICTIONARY_FRAME_MAGIC:
                content = bytes(archive[offset - size : offset])
                if content.startswith(zstandard.FRAME_HEADER):
                    content = (
                        zstandard.ZstdDecompressor().decompressobj().decompress(content)
                    )
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(content)
                )
            continue
        frame = decompressor.decompressobj()
        chunks = []
        end = offset
        while not frame.eof:
            if end >= len(archive):
                raise ValueError("The archive ends inside a frame")
            chunks.append(frame.decompress(archive[end : end + _READ_BYTES]))
            end = min(end + _READ_BYTES, len(archive))
        yield offset, b"".join(chunks)
        offset = end - len(frame.unused_data)
