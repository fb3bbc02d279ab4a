"""Serialize and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member.

Headers are derived only from the record's content, with no wall-clock time or randomness, so the
same page always serializes to the same bytes.
"""

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from urllib.parse import quote

# Standard profile URI for a revisit whose payload is identical to that of an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

NO_URL = "about:blank"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"


class Capture(NamedTuple):
    """Metadata for one page fetch. `key` is the sort key and is unique within an archive."""

    key: bytes
    page_id: int | None
    url: str
    date: str


class Record(NamedTuple):
    """A parsed response or revisit record. The size and digest describe the full payload."""

    record_type: str
    record_id: str
    page_id: int | None
    url: str
    date: str
    payload_bytes: int
    payload_digest: str
    refers_to_record: str | None
    payload: bytes | None


def warcinfo(name: str, date: str) -> bytes:
    """Build the warcinfo record written at the start of each file."""
    fields = {"Content-Type": "application/warc-fields"}
    block = b"software: loadbay\r\nformat: WARC File Format 1.1\r\n"
    return _build_gzip_member("warcinfo", name.encode(), date, fields, block)


def response(capture: Capture, payload: bytes) -> bytes:
    """Build a response record containing the page's payload."""
    fields = _page_fields(capture, hashlib.sha1(payload).digest())
    block = _build_http_header(len(payload)) + payload
    return _build_gzip_member("response", capture.key, capture.date, fields, block)


def revisit(
    capture: Capture, original: Capture, payload_bytes: int, sha1: bytes
) -> bytes:
    """Build a revisit record that references `original` and omits the duplicate payload."""
    fields = _page_fields(capture, sha1) | {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original.key),
        "WARC-Refers-To-Target-URI": _encode_target_uri(original),
        "WARC-Refers-To-Date": original.date,
        "WARC-Truncated": "length",
    }
    return _build_gzip_member(
        "revisit", capture.key, capture.date, fields, _build_http_header(payload_bytes)
    )


def members(chunks: Iterable[bytes]) -> Iterator[tuple[int, int, bytes]]:
    """Yield (offset, compressed length, content) for each gzip member in a stream of chunks."""
    start = 0
    end = 0
    parts = []
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    for chunk in chunks:
        while chunk:
            parts.append(decompressor.decompress(chunk))
            end = end + len(chunk) - len(decompressor.unused_data)
            chunk = decompressor.unused_data
            if decompressor.eof:
                yield start, end - start, b"".join(parts)
                start = end
                parts = []
                decompressor = zlib.decompressobj(_GZIP_WBITS)
    if parts:
        raise ValueError(f"the record at offset {start} is cut off")


def parse(content: bytes) -> Record | None:
    """Parse a decompressed record, returning None unless it is a response or revisit.

    Raises `ValueError` on a length or digest mismatch.
    """
    header, _, body = content.partition(_BLANK_LINE)
    fields = _parse_header_fields(header)
    block = body[: int(fields["Content-Length"])]
    record_id = fields["WARC-Record-ID"]
    if body[len(block) :] != _BLANK_LINE or fields[
        "WARC-Block-Digest"
    ] != _compute_digest(block):
        raise ValueError(f"the block of {record_id} does not match its header")
    if (record_type := fields["WARC-Type"]) not in ("response", "revisit"):
        return None
    http_header, _, payload = block.partition(_BLANK_LINE)
    expected = (
        int(_parse_header_fields(http_header)["Content-Length"]),
        fields["WARC-Payload-Digest"],
    )
    if record_type == "response" and expected != (
        len(payload),
        _compute_digest(payload),
    ):
        raise ValueError(f"the payload of {record_id} does not match its header")
    return Record(
        record_type,
        record_id,
        int(fields["Page-ID"]) if "Page-ID" in fields else None,
        fields["WARC-Target-URI"],
        fields["WARC-Date"],
        expected[0],
        expected[1].removeprefix("sha1:"),
        fields.get("WARC-Refers-To"),
        payload if record_type == "response" else None,
    )


def _build_gzip_member(
    record_type: str, key: bytes, date: str, fields: dict[str, object], block: bytes
) -> bytes:
    header = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _record_id(key),
        "WARC-Date": date,
        **fields,
    }
    header |= {
        "WARC-Block-Digest": _compute_digest(block),
        "Content-Length": len(block),
    }
    compressor = zlib.compressobj(wbits=_GZIP_WBITS)
    return (
        compressor.compress(_format_header("WARC/1.1", header) + block + _BLANK_LINE)
        + compressor.flush()
    )


def _page_fields(capture: Capture, sha1: bytes) -> dict[str, object]:
    return {
        "WARC-Target-URI": _encode_target_uri(capture),
        "WARC-Payload-Digest": _format_digest(sha1),
        "Page-ID": capture.page_id,
        "Content-Type": "application/http;msgtype=response",
    }


def _build_http_header(payload_bytes: int) -> bytes:
    fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": payload_bytes,
    }
    return _format_header("HTTP/1.1 200 OK", fields)


def _format_header(first_line: str, fields: dict[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_header_fields(header: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])


def _encode_target_uri(capture: Capture) -> str:
    """Percent-encode the URL as printable ASCII to prevent header injection via line breaks."""
    return quote(capture.url, safe=string.punctuation) or NO_URL


def _record_id(key: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, key.hex()).urn}>"


def _compute_digest(data: bytes) -> str:
    return _format_digest(hashlib.sha1(data).digest())


def _format_digest(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()
