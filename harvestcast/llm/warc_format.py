"""Serialize and parse WARC 1.1 records (ISO 28500) as byte streams, with one gzip member per record.

Both reading and writing hold at most one payload chunk in memory.
"""

import base64
import hashlib
import re
import string
import zlib
from collections.abc import Iterable, Iterator
from typing import Any
from urllib.parse import quote

from harvestcast.operators.row_streams import RowIterator

RESPONSE, REVISIT = "response", "revisit"
HEADER_TERMINATOR = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = 16 + zlib.MAX_WBITS
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
DEFAULT_URL = "about:blank"
INFLATE_BYTES = 2**16
MAX_HEADER_BYTES = 2**24


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _serialize_header(first_line: str, fields: dict[str, Any]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + HEADER_TERMINATOR


def deflate_record(
    record: dict[str, Any], chunks: Iterable[bytes], captured_at: str
) -> Iterator[bytes]:
    """Yield a record's gzip member, one block per chunk. A record with an `original` is a revisit with no payload."""
    is_revisit = record["original"] is not None
    http_header = _serialize_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": record["payload_bytes"],
        },
    )
    fields = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": record["record_id"],
        "WARC-Date": captured_at,
        "WARC-Target-URI": quote(record["url"] or DEFAULT_URL, safe=string.punctuation),
        "WARC-Payload-Digest": _format_digest(bytes.fromhex(record["payload_digest"])),
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": record["original"],
        "Page-ID": record["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header)
        + (0 if is_revisit else record["payload_bytes"]),
    }
    compressor = zlib.compressobj(wbits=GZIP_WBITS)
    block = compressor.compress(_serialize_header("WARC/1.1", fields) + http_header)
    for chunk_no, chunk in enumerate(() if is_revisit else chunks):
        if chunk_no:
            yield block + compressor.flush(zlib.Z_SYNC_FLUSH)
            block = b""
        block += compressor.compress(chunk)
    yield block + compressor.compress(HEADER_TERMINATOR) + compressor.flush()


class _GzipMemberReader:
    """Buffered reader that lazily decompresses concatenated gzip members."""

    def __init__(self, blocks: Iterator[bytes]) -> None:
        self._pieces = blocks
        self._raw = b""
        self._content = bytearray()
        self._member = None

    def at_end(self) -> bool:
        return not self._content and not self._inflate()

    def read(self, size: int) -> bytes:
        while len(self._content) < size:
            if not self._inflate():
                raise ValueError("The archive ends inside a record.")
        data = bytes(self._content[:size])
        del self._content[:size]
        return data

    def read_header(self, max_bytes: int) -> bytes:
        """Read through the next blank line, or read `max_bytes` bytes if there is none within that limit."""
        while (end := self._content.find(HEADER_TERMINATOR, 0, max_bytes)) < 0 and len(
            self._content
        ) < max_bytes:
            if not self._inflate():
                break
        return self.read(max_bytes if end < 0 else end + len(HEADER_TERMINATOR))

    def skip_to_next_member(self) -> None:
        self._content.clear()
        self._member = None
        while (start := self._raw.find(GZIP_MAGIC)) < 0 and (
            block := next(self._pieces, None)
        ) is not None:
            self._raw = self._raw[1 - len(GZIP_MAGIC) :] + block
        self._raw = self._raw[start:] if start >= 0 else b""

    def _inflate(self) -> bool:
        """Decompress more data into the buffer, or return False at EOF. NUL bytes between members are padding."""
        while True:
            if self._member is None:
                self._raw = self._raw.lstrip(b"\0")
                self._member = zlib.decompressobj(GZIP_WBITS) if self._raw else None
            if self._member is not None and (data := self._decompress()):
                self._content += data
                return True
            if not self._raw:
                self._raw = next(self._pieces, b"")
            if not self._raw and self._member is not None:
                raise ValueError("The archive ends inside a gzip member.")
            if not self._raw:
                return False

    def _decompress(self) -> bytes:
        decompressor = self._member
        try:
            data = decompressor.decompress(self._raw, INFLATE_BYTES)
        except zlib.error as error:
            self._raw = self._raw[1:]
            raise ValueError("A gzip member is damaged.") from error
        self._raw, self._member = (
            (decompressor.unused_data, None)
            if decompressor.eof
            else (decompressor.unconsumed_tail, decompressor)
        )
        return data


def _read_header_fields(reader: _GzipMemberReader) -> dict[str, str]:
    text = reader.read_header(MAX_HEADER_BYTES).decode(errors="replace")
    version, *lines = (
        text.strip().replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")
    )
    fields = {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if (
        not version.startswith("WARC/")
        or not fields.get("content-length", "").isdecimal()
    ):
        raise ValueError("This is not the header of a record.")
    return fields


def _read_payload(
    reader: _GzipMemberReader, fields: dict[str, str], chunk_bytes: int
) -> RowIterator:
    size = int(fields["content-length"])
    digest = hashlib.sha1()
    if fields.get("content-type", "").startswith("application/http"):
        size -= len(reader.read_header(min(size, MAX_HEADER_BYTES)))
    for chunk_no, start in enumerate(range(0, max(size, 1), chunk_bytes)):
        end = min(start + chunk_bytes, size)
        digest.update(chunk := reader.read(end - start))
        if end == size and reader.read(len(HEADER_TERMINATOR)) != HEADER_TERMINATOR:
            raise ValueError("A record is not as long as its header says.")
        yield {
            "chunk_no": chunk_no,
            "chunk": chunk,
            "is_last": end == size,
            "payload_bytes": end,
            "payload_digest": digest.hexdigest(),
            "status": (
                _get_digest_status(fields, digest.digest()) if end == size else None
            ),
        }


def _get_digest_status(fields: dict[str, str], sha1: bytes) -> str:
    declared = fields.get("warc-payload-digest", "").lower()
    should_verify = declared.startswith("sha1:") and fields.get("warc-type") != REVISIT
    return (
        "digest_mismatch"
        if should_verify
        and declared not in (_format_digest(sha1).lower(), f"sha1:{sha1.hex()}")
        else "ok"
    )


def _parse_page_id(value: str) -> int | None:
    """Parse a 64-bit page ID, or return None. Other writers may use the field differently in valid records."""
    return (
        int(value)
        if re.fullmatch("-?[0-9]{1,19}", value) and -(2**63) <= int(value) < 2**63
        else None
    )


def _extract_record_metadata(fields: dict[str, str]) -> dict[str, Any]:
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": _parse_page_id(fields.get("page-id", "")),
        "url": fields.get("warc-target-uri"),
        "original": fields.get("warc-refers-to"),
    }


def inflate_records(blocks: Iterator[bytes], chunk_bytes: int) -> RowIterator:
    """Yield an archive's chunk rows. On corrupt data, yield a `damaged` row and resume at the next gzip member."""
    reader = _GzipMemberReader(blocks)
    while True:
        record = {}
        try:
            if reader.at_end():
                return
            fields = _read_header_fields(reader)
            record = _extract_record_metadata(fields)
            for chunk in _read_payload(reader, fields, chunk_bytes):
                yield record | chunk
        except ValueError:
            yield record | {"is_last": True, "status": "damaged"}
            reader.skip_to_next_member()
