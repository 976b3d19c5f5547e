"""Serialize and parse individual WARC 1.1 (ISO 28500) records for web pages."""

import base64
import hashlib
import re
import uuid
from typing import NamedTuple
from urllib.parse import quote

RECORD_SCHEMA = (
    "record_id string, record_type string, page_id bigint, url string, "
    "refers_to_record string, payload binary"
)

_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HEADER_TERMINATOR = b"\r\n\r\n"
_UNSAFE_HEADER_CHAR_RE = re.compile(r"[\x00-\x20\x7f]")


class Record(NamedTuple):
    """A parsed WARC record. A revisit has no `payload` and references the record that stores it."""

    record_id: str
    record_type: str
    page_id: int | None
    url: str | None
    refers_to_record: str | None
    payload: bytes | None


def format_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_page_id: int | None,
    date: str,
) -> tuple[str, bytes]:
    """Return the ID and bytes of a response record, or a revisit if `original_page_id` is set."""
    digest = _payload_digest(payload)
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n%b"
        % (len(payload), payload if original_page_id is None else b"")
    )
    record_id = _make_record_id(page_id, digest)
    fields = {
        "WARC-Type": "response" if original_page_id is None else "revisit",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": url
        and _UNSAFE_HEADER_CHAR_RE.sub(lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": digest,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original_page_id is not None:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE_URI,
            "WARC-Refers-To": _make_record_id(original_page_id, digest),
        }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return record_id, _HEADER_TERMINATOR.join([header, block, b""])


def parse_record(record: bytes) -> Record:
    """Parse a record from `format_record`. Raises `ValueError` on a payload digest mismatch."""
    header, _, body = record.partition(_HEADER_TERMINATOR)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    payload = None
    if fields["WARC-Type"] == "response":
        payload = body[: int(fields["Content-Length"])].partition(_HEADER_TERMINATOR)[2]
        if _payload_digest(payload) != fields["WARC-Payload-Digest"]:
            raise ValueError(f"Record {fields['WARC-Record-ID']} is damaged")
    return Record(
        fields["WARC-Record-ID"],
        fields["WARC-Type"],
        int(fields["Page-ID"]) if "Page-ID" in fields else None,
        fields.get("WARC-Target-URI"),
        fields.get("WARC-Refers-To"),
        payload,
    )


def _payload_digest(payload: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"


def _make_record_id(page_id: int | None, digest: str) -> str:
    """Build a deterministic record ID, so a revisit can reference its response without a join."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{digest}/{page_id}').urn}>"
