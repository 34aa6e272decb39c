"""Reading and writing individual WARC 1.1 records and their CDXJ index lines."""

import base64
import hashlib
import io
import json
import re
import zlib
from collections.abc import Mapping
from typing import NamedTuple

_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_FOLDED_LINE_PATTERN = re.compile(r"\r\n[ \t]+")
_HTTP_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_URL_PATTERN = re.compile(
    r"https?://(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)(:\d+)?/?([^#]*)"
)


class Record(NamedTuple):
    """A parsed WARC record. The keys of ``headers`` are lowercase."""

    headers: dict[str, str]
    block: bytes

    def status_and_payload(self) -> tuple[int | None, bytes]:
        """Return the HTTP status and dechunked body, or ``(None, block)`` for a non-HTTP record."""
        if (
            not self.headers.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return None, self.block
        header_bytes, body = [
            *_HTTP_HEADER_END_PATTERN.split(self.block, maxsplit=1),
            b"",
        ][:2]
        if body and re.search(rb"(?im)^transfer-encoding:.*chunked", header_bytes):
            body = _decode_chunked_body(body)
        status_match = re.match(rb"HTTP/\S+ +(\d{3})", header_bytes)
        return status_match and int(status_match[1]), body


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest as uppercase Base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def pack_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as its own gzip member to allow random access."""
    fields = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    header_bytes = f"WARC/1.1\r\n{fields}Content-Length: {len(block)}".encode()
    return zlib.compress(
        header_bytes + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR,
        level=1,
        wbits=_GZIP_WBITS,
    )


def unpack_record(data: bytes) -> Record:
    """Parse one plain or gzipped record. Raise ``ValueError`` if it is corrupt."""
    if data.startswith(_GZIP_MAGIC):
        try:
            data = zlib.decompress(data, _GZIP_WBITS)
        except zlib.error as exc:
            raise ValueError(f"the record can't be decompressed: {exc}") from exc
    header_bytes, _, rest = data.partition(_HEADER_TERMINATOR)
    version, *lines = _FOLDED_LINE_PATTERN.sub(
        " ", header_bytes.decode(errors="replace")
    ).split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("no WARC record starts here")
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    length = int(headers.get("content-length", -1))
    if not 0 <= length <= len(rest):
        raise ValueError("the record is cut short or has no length")
    return Record(headers, rest[:length])


def format_index_line(url: str, timestamp: str, **fields: object) -> str:
    """Format a CDXJ line that sorts by reversed host name, then by path and timestamp."""
    key = url.lower()
    if url_match := _URL_PATTERN.match(key):
        host, port, path = url_match.groups("")
        key = f"{','.join(reversed(host.split('.')))}{port})/{path}"
    return f"{key} {timestamp} {json.dumps({'url': url, **fields})}\n"


def parse_index_line(line: bytes) -> dict:
    """Parse a CDXJ line into a dict of its JSON fields and its ``timestamp``."""
    _, timestamp, fields = line.decode().split(" ", 2)
    return json.loads(fields) | {"timestamp": timestamp}


def _decode_chunked_body(body: bytes) -> bytes:
    stream, chunks = io.BytesIO(body), []
    while length := int(stream.readline().partition(b";")[0], 16):
        chunks.append(stream.read(length))
        stream.readline()
    return b"".join(chunks)
