"""Format, parse and locate WARC 1.1 (ISO 28500) records, uncompressed or one per gzip member."""

import re
import zlib
from collections.abc import Callable, Iterator, Mapping

# Magic bytes that start a record: its version line, or the header of a deflated gzip member.
PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
_DOUBLE_CRLF = b"\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_STEP_BYTES, _MAX_HEADER_BYTES = 1 << 12, 1 << 24

# Takes an offset and a size; returns fewer bytes than requested only at the end of the file.
Reader = Callable[[int, int], bytes]


def format_record(
    headers: Mapping[str, str], block: bytes, gzip_level: int | None
) -> bytes:
    """Serialize headers and a content block as a record, gzipped unless `gzip_level` is None."""
    fields = {**headers, "Content-Length": len(block)}
    header_text = "WARC/1.1" + "".join(
        f"\r\n{name}: {value}" for name, value in fields.items()
    )
    record = b"".join((header_text.encode(), _DOUBLE_CRLF, block, _DOUBLE_CRLF))
    return (
        record if gzip_level is None else zlib.compress(record, gzip_level, _GZIP_WBITS)
    )


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Return a record's headers, keyed by lowercase name, and its payload without HTTP headers."""
    record = zlib.decompress(data, _GZIP_WBITS) if data.startswith(GZIP_MAGIC) else data
    header_bytes, _, body = record.partition(_DOUBLE_CRLF)
    lines = re.sub(r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    headers = {
        name.lower(): value.strip()
        for name, _, value in (x.partition(":") for x in lines)
    }
    if len(body) != int(headers.get("content-length", -1)) + len(_DOUBLE_CRLF):
        raise ValueError("Each gzip member of an archive must hold exactly one record")
    block = body[: -len(_DOUBLE_CRLF)]
    is_http = headers.get("content-type", "").startswith("application/http")
    return headers, block.partition(_DOUBLE_CRLF)[2] if is_http else block


def find_candidate_records(
    read: Reader, start: int, end: int
) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of each candidate record that starts in [start, end).

    Payload bytes can produce false positives, which can only be ruled out by following the record
    chain from the start of the file.
    """
    is_gzipped = read(0, len(GZIP_MAGIC)) == GZIP_MAGIC
    magic, find_end = (
        (GZIP_MAGIC, _find_gzip_member_end)
        if is_gzipped
        else (PLAIN_MAGIC, _find_record_end)
    )
    for match in re.finditer(
        re.escape(magic), read(start, end - start + len(magic) - 1)
    ):
        if record_end := find_end(read, start + match.start()):
            yield start + match.start(), record_end


def _find_record_end(read: Reader, offset: int) -> int | None:
    size = _STEP_BYTES
    while (header_end := (buffer := read(offset, size)).find(_DOUBLE_CRLF)) < 0:
        if len(buffer) < size or size >= _MAX_HEADER_BYTES:
            return None
        size *= 4
    length_match = _CONTENT_LENGTH_PATTERN.search(buffer, 0, header_end + 2)
    if not length_match:
        return None
    block_end = offset + header_end + len(_DOUBLE_CRLF) + int(length_match[1])
    is_terminated = read(block_end, len(_DOUBLE_CRLF)) == _DOUBLE_CRLF
    return block_end + len(_DOUBLE_CRLF) if is_terminated else None


def _find_gzip_member_end(read: Reader, offset: int) -> int | None:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    prefix = b""
    while not decompressor.eof:
        chunk = read(offset, _STEP_BYTES)
        try:
            prefix = (prefix + decompressor.decompress(chunk))[: len(PLAIN_MAGIC)]
        except zlib.error:
            return None
        if not chunk or not PLAIN_MAGIC.startswith(prefix):
            return None
        offset += len(chunk)
    return offset - len(decompressor.unused_data) if prefix == PLAIN_MAGIC else None
