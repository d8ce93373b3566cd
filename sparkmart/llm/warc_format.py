"""Read and write individual web archive records (WARC 1.1, ISO 28500), each stored as a separate gzip member."""

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 2**16


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_record(
        headers, b"software: sparkmart\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(page: dict, date: str) -> bytes:
    """Build a response record with the page's ``payload``, or a revisit record if ``refers_to`` is set."""
    page_id = page["page_id"]
    payload = page["payload"]
    digest = hashlib.sha256(payload).hexdigest()
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(f"{page_id}/{digest}"),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7F]",
            lambda match: quote(match[0]),
            page["url"] or "about:blank",
        ),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    if page["refers_to"] is None:
        return _build_record(headers, http_header + _BLANK_LINE + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(f"{page['refers_to']}/{digest}"),
    }
    return _build_record(headers | revisit_headers, http_header + _BLANK_LINE)


def _make_record_id(name: str) -> str:
    """Derive a deterministic ID from the content, so a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _build_record(headers: dict, block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_text = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return header_text.encode() + _BLANK_LINE + block + _BLANK_LINE


def parse_record(record: bytes) -> dict:
    """Parse headers and payload. Raise ValueError for a truncated record or a response with a SHA-256 mismatch."""
    header_bytes, _, body = record.partition(_BLANK_LINE)
    version, *lines = header_bytes.decode(errors="replace").split("\r\n")
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(headers.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= length <= len(body):
        raise ValueError(f"Not a whole WARC record: {record[:60]!r}")

    is_http = headers.get("content-type", "").startswith("application/http")
    payload = body[:length].partition(_BLANK_LINE)[2] if is_http else body[:length]
    record_type = headers.get("warc-type")
    digest = headers.get("warc-payload-digest")
    if record_type == "response" and re.fullmatch("sha256:[0-9a-f]{64}", digest or ""):
        if not digest.endswith(hashlib.sha256(payload).hexdigest()):
            raise ValueError(
                f"The payload of {headers.get('warc-record-id')} does not match its digest."
            )
    page_id = headers.get("warc-page-id", "")
    return {
        "page_id": int(page_id) if re.fullmatch("-?[0-9]+", page_id) else None,
        "url": headers.get("warc-target-uri"),
        "record_type": record_type,
        "record_id": headers.get("warc-record-id"),
        "refers_to_record": headers.get("warc-refers-to"),
        "digest": digest,
        "payload": payload,
    }


def compress(record: bytes) -> bytes:
    return zlib.compress(record, wbits=_GZIP_WBITS)


def decompress(member: bytes) -> bytes:
    return zlib.decompress(member, wbits=_GZIP_WBITS)


def scan_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and content of each gzip member, keeping one in memory at a time."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        input_length = 0
        while not decompressor.eof:
            if not (buffer := buffer or stream.read(_READ_BYTES)):
                raise ValueError(
                    f"The archive ends inside the record at byte {offset}."
                )
            input_length += len(buffer)
            chunks.append(decompressor.decompress(buffer))
            buffer = decompressor.unused_data
        length = input_length - len(buffer)
        yield offset, length, b"".join(chunks)
        offset += length
