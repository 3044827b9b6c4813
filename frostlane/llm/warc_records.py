"""Serialize, parse and verify individual WARC 1.1 records."""

import base64
import hashlib
import uuid
from collections.abc import Iterator
from string import punctuation
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"


class Capture(NamedTuple):
    """Page metadata: a `key` fingerprinting the whole page, id, URL, and payload size and SHA-1."""

    key: str
    page_id: int | None
    url: str | None
    size: int
    sha1: bytes

    def record_id(self, copy_idx: int = 0) -> str:
        """Return a deterministic record id; `copy_idx` distinguishes duplicate rows."""
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.key}/{copy_idx}').urn}>"

    def target(self) -> str:
        """Return the target URI, percent-encoding characters that are not valid in a header."""
        return quote(self.url or UNKNOWN_URL, safe=punctuation)


def build_record(
    page: Capture, copy_idx: int, payload: bytes, original: Capture | None, date: str
) -> bytes:
    """Build a response record, or a revisit record without the payload if `original` is given."""
    block = b"HTTP/1.1 200 OK\r\n" + _serialize_headers(
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": page.size}
    )
    if original is None:
        block += payload
    headers = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": page.record_id(copy_idx),
        "WARC-Date": date,
        "WARC-Target-URI": page.target(),
        "WARC-Payload-Digest": _format_digest(page.sha1),
        "WARC-Block-Digest": _compute_digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
        "Page-ID": page.page_id,
    }
    if original is not None:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id(),
            "WARC-Refers-To-Target-URI": original.target(),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    return _VERSION + _serialize_headers(headers) + block + _BLANK_LINE


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield records from an uncompressed stream, raising ValueError on a corrupt record."""
    while version := stream.readline():
        if version != _VERSION:
            raise ValueError(f"a WARC record cannot start with {version[:20]!r}")
        headers = _parse_headers(iter(lambda: stream.readline().rstrip(), b""))
        block = stream.read(int(headers["Content-Length"]))
        head, _, payload = block.partition(_BLANK_LINE)
        is_response = headers["WARC-Type"] == "response"
        if (
            stream.read(len(_BLANK_LINE)) != _BLANK_LINE
            or _compute_digest(block) != headers["WARC-Block-Digest"]
            or (
                is_response
                and _compute_digest(payload) != headers["WARC-Payload-Digest"]
            )
        ):
            raise ValueError(
                f"record {headers['WARC-Record-ID']} does not match its digests"
            )
        yield {
            "page_id": _parse_optional_int(headers.get("Page-ID")),
            "payload_bytes": int(
                _parse_headers(iter(head.splitlines()[1:]))["Content-Length"]
            ),
            "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
            "record_type": headers["WARC-Type"],
            "refers_to": _parse_optional_int(headers.get("Refers-To-Page-ID")),
            "url": headers["WARC-Target-URI"],
            "record_id": headers["WARC-Record-ID"],
            "refers_to_record": headers.get("WARC-Refers-To"),
            "payload": payload if is_response else None,
        }


def _compute_digest(content: bytes) -> str:
    return _format_digest(hashlib.sha1(content).digest())


def _format_digest(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()


def _serialize_headers(headers: dict) -> bytes:
    lines = [
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    ]
    return "".join([*lines, "\r\n"]).encode()


def _parse_headers(lines: Iterator[bytes]) -> dict[str, str]:
    return dict(line.decode().split(": ", 1) for line in lines)


def _parse_optional_int(value: str | None) -> int | None:
    return None if value is None else int(value)
