"""Serialize and parse WARC 1.1 records, each compressed separately to allow random access."""

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from typing import BinaryIO

_CRLF = "\r\n"
_DOUBLE_CRLF = b"\r\n\r\n"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_READ_BYTES = 1 << 16


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _format_headers(first_line: str, fields: dict[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return _CRLF.join([first_line, *lines]).encode() + _DOUBLE_CRLF


def format_record(page: dict, date: str) -> bytes:
    """Serialize a page as a gzipped response, or a payload-free revisit if `refers_to` is set."""
    is_revisit = page["refers_to"] is not None
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else page["payload"]
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": page["url"] or "",
        "WARC-Page-ID": page["page_id"],
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": page["refers_to"],
        "WARC-Refers-To-Target-URI": page["refers_to_url"],
        "WARC-Refers-To-Date": date if is_revisit else None,
        "WARC-Payload-Digest": f"sha1:{_base32(page['sha1'])}",
        "WARC-Block-Digest": f"sha1:{_base32(hashlib.sha1(block).digest())}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return gzip.compress(
        _format_headers("WARC/1.1", fields) + block + _DOUBLE_CRLF,
        compresslevel=4,
        mtime=0,
    )


def parse_record(record: bytes) -> dict:
    """Parse an uncompressed WARC record. Raises `ValueError` on a payload SHA-1 mismatch."""
    header_bytes, _, body = record.partition(_DOUBLE_CRLF)
    version, *lines = header_bytes.decode(errors="replace").split(_CRLF)
    if not version.startswith("WARC/"):
        raise ValueError(f"Not a WARC record: {version[:40]!r}")
    headers = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip(" \t") for name, _, value in headers}
    block = body[: int(fields["content-length"])]
    if body[len(block) :].strip():
        raise ValueError("Each record must be compressed on its own.")

    algorithm, _, expected_digest = fields.get("warc-payload-digest", "").partition(":")
    payload = None
    digest = expected_digest if algorithm == "sha1" else None
    if fields["warc-type"] != "revisit":
        is_http = fields.get("content-type", "").startswith("application/http")
        payload = block.partition(_DOUBLE_CRLF)[2] if is_http else block
        actual_digest = hashlib.sha1(payload).digest()
        if digest not in (None, _base32(actual_digest), actual_digest.hex()):
            raise ValueError(
                f"The payload of {fields['warc-record-id']} fails its digest."
            )
        digest = _base32(actual_digest)
    page_id = fields.get("warc-page-id", "")
    return {
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "url": fields.get("warc-target-uri") or None,
        "date": fields.get("warc-date"),
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to": fields.get("warc-refers-to"),
        "refers_to_url": fields.get("warc-refers-to-target-uri") or None,
        "payload_digest": digest,
        "payload": payload,
    }


def gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield each gzip member's offset, length and content. Raises `EOFError` if truncated."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or stream.read(_READ_BYTES)):
                raise EOFError(f"The record at byte {offset} is cut short.")
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield offset, length, b"".join(chunks)
        offset += length
